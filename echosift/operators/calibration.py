"""Fit station-specific calibration parameters from normalized, labelled detections."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    covar_pop,
    exp,
    least,
    lit,
    log,
    log10,
    map_from_arrays,
    radians,
    sqrt,
    stddev_pop,
    when,
)

from echosift.functions.features import from_decibels
from echosift.functions.labels import has_label
from echosift.functions.numbers import finite_or_null
from echosift.operators.cleaning import deduplicate_deliveries
from echosift.operators.layout import alias_columns, with_column_computed_once
from echosift.operators.quantiles import exact_quantiles
from echosift.operators.signatures import (
    KNOTS_TO_MS,
    VESSEL_CLASSES,
    track_signatures,
    with_clutter_baseline,
    with_expected_snr,
    with_sea_state,
)
from echosift.operators.skew import group_join, prefilter
from echosift.schema import CLUTTER, TARGET
from echosift.session import materialize

# Predictors are treated as collinear if the determinant of their correlation matrix is below this threshold.
COLLINEARITY_LIMIT = 1e-12

CLASS_BAND_QUANTILES = {"band_low": 0.1, "typical": 0.5, "band_high": 0.9}

K_QUANTILES = {"low": 0.1, "median": 0.5, "high": 0.8}
K_SHAPES = np.geomspace(200, 0.05, 80)

SHAPE_TOLERANCE = 1e-10
MAX_SHAPE_ITERATIONS = 200
# The sea state scale has ten levels. A much higher cardinality means the column does not contain sea states.
MAX_SEA_STATES = 10_000


def snr_calibration(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the median and median absolute deviation of vessel SNR residuals (measured vs. expected) per run."""
    vessels = with_expected_snr(
        detections.filter(has_label(TARGET) & col("run_id").isNotNull()), runs
    )
    residuals = materialize(vessels.select("run_id", "residual_db"))
    offsets = materialize(
        exact_quantiles(residuals, ["run_id"], "residual_db", {"offset_db": 0.5})
    )
    deviations = group_join(residuals, offsets, ["run_id"]).select(
        "run_id", F.abs(col("residual_db") - col("offset_db")).alias("deviation")
    )
    spreads = exact_quantiles(
        deviations, ["run_id"], "deviation", {"spread_db": 0.5}
    ).drop("value_count")
    return (
        runs.select("run_id")
        .join(offsets, "run_id", "left")
        .join(spreads, "run_id", "left")
        .select(
            "run_id",
            coalesce("value_count", lit(0)).alias("row_count"),
            "offset_db",
            "spread_db",
        )
    )


def fit_clutter_baseline(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of clutter cross-section on log range, sea state and the cosine of azimuth.

    Covariances are computed in one pass, and the three normal equations are solved with Cramer's rule. All columns
    except ``row_count`` are null if the solution is not unique, e.g. when there is only one sea state.
    """
    predictors = {
        "range_coef": log10(col("range_m") / 1000),
        "sea_coef": col("sea_state").cast("double"),
        "azimuth_coef": cos(radians("azimuth_deg")),
    }
    df = (
        _clutter_with_sea_state(detections, runs)
        .select("rcs_dbsm", *alias_columns(predictors))
        .dropna()
    )
    moments = df.agg(
        count("*").alias("row_count"),
        least(*(F.max(name) - F.min(name) for name in predictors)).alias("narrowest"),
        *(avg(name).alias(f"mean_{name}") for name in df.columns),
        *(
            covar_pop(a, b).alias(f"{a}_{b}")
            for a in df.columns
            for b in df.columns
            if a <= b
        ),
    )

    def covariance(a: str, b: str) -> Column:
        return col("_".join(sorted((a, b))))

    def determinant(replaced_column: str | None = None) -> Column:
        columns = [
            "rcs_dbsm" if name == replaced_column else name for name in predictors
        ]
        (a, b, c), (d, e, f), (g, h, i) = (
            [covariance(row, column) for column in columns] for row in predictors
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    variance_product = math.prod(covariance(name, name) for name in predictors)
    is_unique = (col("narrowest") > COLLINEARITY_LIMIT) & (
        determinant() > COLLINEARITY_LIMIT * variance_product
    )
    slopes = {
        name: when(is_unique, determinant(name) / determinant()) for name in predictors
    }
    intercept = col("mean_rcs_dbsm") - sum(
        col(name) * col(f"mean_{name}") for name in predictors
    )
    explained_variance = sum(
        col(name) * covariance(name, "rcs_dbsm") for name in predictors
    )
    rmse = sqrt(F.abs(covariance("rcs_dbsm", "rcs_dbsm") - explained_variance))
    coefficients = moments.withColumns(slopes)
    return coefficients.select(
        "row_count", intercept.alias("intercept"), *predictors, rmse.alias("rmse")
    )


def fit_clutter_weibull(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit the maximum-likelihood Weibull shape and scale of clutter amplitude relative to baseline, per sea state.

    The shape is found by Newton's method. Each iteration runs one aggregation over all amplitudes, covering all sea
    states at once. Both parameters are null for a sea state with fewer than two distinct amplitudes.
    """
    log_amplitudes = materialize(_log_amplitudes(detections, runs))
    aggs = {
        "low": F.min("log"),
        "peak": F.max("log"),
        "mean": avg("log"),
        "std": stddev_pop("log"),
    }
    stats = materialize(
        log_amplitudes.groupBy("sea_state").agg(
            count("*").alias("row_count"), *alias_columns(aggs)
        )
    )
    fittable_states = stats.filter(col("low") < col("peak")).take(MAX_SEA_STATES + 1)
    if len(fittable_states) > MAX_SEA_STATES:
        raise ValueError(
            f"The capture runs name more than {MAX_SEA_STATES} different sea states."
        )

    # Initial estimate: the log of a Weibull variable has a standard deviation of pi / (shape * sqrt(6)).
    solvers = {
        row.sea_state: _WeibullShapeSolver(
            row.peak, row.mean, math.pi / math.sqrt(6) / row.std
        )
        for row in fittable_states
    }
    for _ in range(MAX_SHAPE_ITERATIONS):
        unconverged = {
            state: solver for state, solver in solvers.items() if solver.scale is None
        }
        if not unconverged:
            return stats.select(
                "sea_state",
                "row_count",
                _lookup_by_sea_state(
                    {state: solver.shape for state, solver in solvers.items()}
                ).alias("weibull_shape"),
                _lookup_by_sea_state(
                    {state: solver.scale for state, solver in solvers.items()}
                ).alias("weibull_scale"),
            )
        for state, *moments in _weighted_log_moments(
            log_amplitudes, unconverged
        ).collect():
            unconverged[state].step(*moments)
    raise RuntimeError(
        f"The Weibull shape did not settle in {MAX_SHAPE_ITERATIONS} passes."
    )


def fit_clutter_k_distribution(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a K-distribution to clutter amplitude relative to baseline, per sea state.

    Amplitude is modelled as Rayleigh speckle of scale ``k_scale`` whose power is modulated by a gamma texture with
    mean 1 and shape ``k_shape``. A smaller shape means spikier clutter. A few vessels among the clutter would dominate
    moment estimates, so the fit matches exact quantiles instead: the shape to the ratio of the 80th to the 10th
    percentile, and the scale to the median. The shape is at least 0.05, or null if the clutter is no spikier than
    speckle alone.
    """
    quantiles = exact_quantiles(
        materialize(_log_amplitudes(detections, runs)),
        ["sea_state"],
        "log",
        K_QUANTILES,
    )
    states = quantiles.take(MAX_SEA_STATES + 1)
    if len(states) > MAX_SEA_STATES:
        raise ValueError(
            f"The capture runs name more than {MAX_SEA_STATES} different sea states."
        )
    low, median, high = np.transpose(
        [k_log_quantiles(shape, list(K_QUANTILES.values())) for shape in K_SHAPES]
    )

    def fit_sea_state(state: Row) -> tuple:
        spread = state.high - state.low
        shape = (
            math.exp(np.interp(spread, high - low, np.log(K_SHAPES)))
            if spread > high[0] - low[0]
            else None
        )
        return (
            state.sea_state,
            state.value_count,
            shape,
            math.exp(state.median - np.interp(spread, high - low, median)),
        )

    schema = "sea_state int, row_count bigint, k_shape double, k_scale double"
    return detections.sparkSession.createDataFrame(
        list(map(fit_sea_state, states)), schema
    )


def k_log_quantiles(shape: float, probabilities: Sequence[float]) -> np.ndarray:
    """Compute log-amplitude quantiles of a K-distribution with scale 1.

    Log power is the sum of the log gamma texture and the log speckle power, so their densities are convolved.
    """
    step = 0.02
    texture = np.arange(-12 / shape - 4, 7, step)
    speckle = np.arange(-16, 4, step)
    masses = np.convolve(
        np.exp(shape * (1 + texture - np.exp(texture))),
        np.exp(speckle - np.exp(speckle) / 2),
    )
    log_powers = texture[0] + speckle[0] + step * (np.arange(len(masses)) + 0.5)
    return np.interp(probabilities, masses.cumsum() / masses.sum(), log_powers) / 2


def fit_vessel_classes(
    vessels: DataFrame, detections: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute cross-section and speed quantile bands for each declared vessel class at this station.

    Each vessel counts once, with its mean measured ``rcs_dbsm`` and its mean reported ``speed_knots``. Bands span
    the 10th to the 90th percentile, since some vessels declare the wrong class.
    """
    speeds = (
        deduplicate_deliveries(
            reports.select("report_id", "track_id", "speed_ms"), "report_id"
        )
        .groupBy("track_id")
        .agg((avg(finite_or_null("speed_ms")) / KNOTS_TO_MS).alias("speed_knots"))
    )
    signatures = track_signatures(prefilter(detections, vessels, "track_id"))
    traits = materialize(
        vessels.filter(col("vessel_type").isin(*VESSEL_CLASSES))
        .join(
            signatures.withColumnRenamed("mean_rcs_dbsm", "rcs_dbsm"),
            "track_id",
            "left",
        )
        .join(speeds, "track_id", "left")
        .unpivot("vessel_type", ["rcs_dbsm", "speed_knots"], "trait", "value")
    )
    bands = exact_quantiles(
        traits, ["vessel_type", "trait"], "value", CLASS_BAND_QUANTILES
    )
    return bands.withColumnRenamed("value_count", "vessels")


@dataclass
class _WeibullShapeSolver:
    """Solves one sea state's likelihood equation using Newton's method with a bisection fallback."""

    peak: float
    mean: float
    shape: float
    low: float = 0.0
    high: float = math.inf
    scale: float | None = None

    def step(
        self, mean_weight: float, first_moment: float, second_moment: float
    ) -> None:
        weighted_mean = first_moment / mean_weight
        residual = weighted_mean + (self.peak - self.mean) - 1 / self.shape
        derivative = second_moment / mean_weight - weighted_mean**2 + 1 / self.shape**2
        if abs(residual / derivative) <= SHAPE_TOLERANCE * self.shape:
            self.scale = math.exp(self.peak + math.log(mean_weight) / self.shape)
            return
        self.low, self.high = (
            (self.shape, self.high) if residual < 0 else (self.low, self.shape)
        )
        candidate = self.shape - residual / derivative
        self.shape = (
            candidate
            if self.low < candidate < self.high
            else (self.low + self.high) / 2
        )


def _weighted_log_moments(
    log_amplitudes: DataFrame, solvers: dict[int, _WeibullShapeSolver]
) -> DataFrame:
    """Compute log-amplitude moments weighted by ``amplitude ** shape``, subtracting the peak to avoid overflow."""
    shifted = col("log") - _lookup_by_sea_state(
        {state: solver.peak for state, solver in solvers.items()}
    )
    weight = exp(
        shifted
        * _lookup_by_sea_state(
            {state: solver.shape for state, solver in solvers.items()}
        )
    )
    df = log_amplitudes.filter(col("sea_state").isin(*solvers))
    return df.groupBy("sea_state").agg(
        avg(weight), avg(weight * shifted), avg(weight * shifted * shifted)
    )


def _lookup_by_sea_state(values: dict[int, float]) -> Column:
    lookup = map_from_arrays(lit(list(values)), lit(list(values.values())))
    return lookup.cast("map<int, double>")[col("sea_state")]


def _log_amplitudes(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each clutter detection's sea state and ``log`` amplitude relative to baseline, where that is finite."""
    clutter = with_clutter_baseline(_clutter_with_sea_state(detections, runs))
    return (
        with_column_computed_once(
            clutter, "log", log(from_decibels(col("rcs_excess_db")))
        )
        .select("sea_state", "log")
        .dropna()
    )


def _clutter_with_sea_state(detections: DataFrame, runs: DataFrame) -> DataFrame:
    return with_sea_state(detections.filter(has_label(CLUTTER)), runs).filter(
        col("sea_state").isNotNull()
    )
