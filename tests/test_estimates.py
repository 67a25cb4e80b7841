"""Tests for statistical fits and approximate aggregations against exact results computed with NumPy."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, rand, when

from echosift.operators import calibration, curves
from echosift.plans import evaluation, profiling, signatures, sql
from echosift.schema import MEASUREMENTS
from echosift.sources.tables import read_detections, read_table
from tests.compare import assert_same, collect_rows, run_sql

KNOWN_SEA_STATE_CLUTTER_SQL = f"""
    SELECT sea_state, rcs_dbsm, log10(range_m / 1000) AS log_range, cos(radians(azimuth_deg)) AS cosine
    FROM {sql.DETECTIONS} JOIN {sql.SEA_STATES} USING (run_id)
    WHERE label = 'clutter' AND range_m > 0 AND sea_state + rcs_dbsm + azimuth_deg IS NOT NULL"""


@pytest.fixture(params=["typical_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pairwise_auc(targets, clutter):
    clutter = np.sort(clutter)
    wins = clutter.searchsorted(targets, "left") + clutter.searchsorted(
        targets, "right"
    )
    return wins.sum() / 2 / len(targets) / len(clutter)


def test_clutter_baseline_matches_least_squares_fit(spark, data_dir):
    pdf = run_sql(data_dir, KNOWN_SEA_STATE_CLUTTER_SQL).to_pandas()
    design_matrix = np.column_stack(
        [np.ones(len(pdf)), pdf.log_range, pdf.sea_state, pdf.cosine]
    )
    coefficients, (squared_error,), *_ = np.linalg.lstsq(design_matrix, pdf.rcs_dbsm)

    fitted = signatures.fit_clutter_baseline(spark, data_dir).first()

    assert list(fitted) == pytest.approx(
        [len(pdf), *coefficients, np.sqrt(squared_error / len(pdf))], rel=1e-9
    )


@pytest.mark.parametrize("condition", ["run_id = 1", "false"])
def test_underdetermined_baseline_is_null(spark, awkward_dir, condition):
    df = read_detections(spark, awkward_dir).where(condition)
    runs_df = read_table(spark, awkward_dir, "capture_runs")

    assert calibration.fit_clutter_baseline(df, runs_df).first()[1:] == (None,) * 5


def test_baseline_with_collinear_predictors_is_null(spark, awkward_dir):
    df = (
        read_detections(spark, awkward_dir)
        .where("run_id <= 2")
        .withColumn("range_m", 700.0 * col("run_id"))
    )

    assert (
        calibration.fit_clutter_baseline(
            df, read_table(spark, awkward_dir, "capture_runs")
        )
        .first()
        .rmse
        is None
    )


def test_weibull_fit_solves_likelihood_equations(spark, data_dir):
    pdf = run_sql(data_dir, KNOWN_SEA_STATE_CLUTTER_SQL).to_pandas()
    pdf["excess"] = (
        pdf.rcs_dbsm + 40 + 20 * pdf.log_range - 2 * pdf.sea_state - 3 * pdf.cosine
    )
    amplitudes = {
        state: 10 ** (group.excess / 10)
        for state, group in pdf[pdf.excess < 3000].groupby("sea_state")
    }

    fitted = signatures.fit_clutter_weibull(spark, data_dir).collect()

    assert {row.sea_state: row.row_count for row in fitted} == {
        state: len(a) for state, a in amplitudes.items()
    }
    for state, _, shape, scale in fitted:
        powers = amplitudes[state] ** shape
        logs = np.log(amplitudes[state])
        assert np.average(logs, weights=powers) - 1 / shape == pytest.approx(
            logs.mean(), abs=1e-7
        )
        assert scale == pytest.approx(powers.mean() ** (1 / shape))


def test_weibull_fit_is_null_for_constant_amplitudes(spark, awkward_dir):
    df = read_detections(spark, awkward_dir).withColumns(
        {name: lit(900.0) for name in MEASUREMENTS}
    )

    fitted = calibration.fit_clutter_weibull(
        df, read_table(spark, awkward_dir, "capture_runs")
    ).collect()

    assert {(row.weibull_shape, row.weibull_scale) for row in fitted} == {(None, None)}


@pytest.mark.parametrize(
    "shape, vessels, tolerance", [(1.5, 0, 0.05), (1.5, 600, 0.15), (0.4, 600, 0.15)]
)
def test_k_distribution_fit_recovers_parameters_despite_outliers(
    spark, awkward_dir, shape, vessels, tolerance
):
    rng = np.random.default_rng(8)
    amplitudes = rng.rayleigh(3.0, 60_000) * np.sqrt(
        rng.gamma(shape, 1 / shape, 60_000)
    )
    amplitudes[:vessels] = 1e7
    # At 1 km and azimuth 0 in the calm sea of run 1, the baseline is -35 dBsm.
    constants = {
        "run_id": 1,
        "label": "clutter",
        "range_m": 1000.0,
        "azimuth_deg": 0.0,
        "doppler_ms": 0.0,
    }
    df = spark.createDataFrame(pa.table({"rcs_dbsm": 10 * np.log10(amplitudes) - 35}))
    df = df.withColumns({name: lit(value) for name, value in constants.items()})

    fitted = calibration.fit_clutter_k_distribution(
        df, read_table(spark, awkward_dir, "capture_runs")
    ).first()

    assert (fitted.k_shape, fitted.k_scale) == pytest.approx(
        (shape, 3.0), rel=tolerance
    )


def test_fitted_k_distribution_samples_match_observed_median(spark, large_dir):
    pdf = run_sql(large_dir, KNOWN_SEA_STATE_CLUTTER_SQL).to_pandas()
    rng = np.random.default_rng(9)
    excess = pdf.rcs_dbsm + 40 + 20 * pdf.log_range - 2 * pdf.sea_state - 3 * pdf.cosine

    for state, _, shape, scale in signatures.fit_clutter_k_distribution(
        spark, large_dir
    ).collect():
        samples = rng.rayleigh(scale, 100_000) * np.sqrt(
            rng.gamma(shape, 1 / shape, 100_000) if shape else 1
        )

        assert np.median(samples) == pytest.approx(
            10 ** (excess[pdf.sea_state == state].median() / 10), rel=0.03
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    pdf = run_sql(
        data_dir,
        f"SELECT * REPLACE (coalesce(run_id, -1) AS run_id) FROM {sql.DETECTIONS}",
    ).to_pandas()

    summary_rows = collect_rows(profiling.describe_numeric_approx(spark, data_dir))

    assert len(summary_rows) == 6 * pdf.run_id.nunique()
    for row in summary_rows:
        values = pdf[pdf.run_id == (row["run_id"] or -1)][row["measurement"]].dropna()
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values > row[name]).sum() <= (1 - quantile + 0.001) * len(
                values
            ) + 1


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_track_count_is_exact_at_low_cardinality(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT coalesce(period, 'all') AS period, count(*) AS row_count, count(DISTINCT track_id) AS approx_tracks
        FROM (SELECT coalesce(ts::DATE::VARCHAR, 'undated') AS period, track_id FROM {sql.DETECTIONS})
        GROUP BY ROLLUP (period)"""

    assert_same(
        profiling.distinct_tracks_approx(spark, folder), run_sql(folder, exact_sql)
    )


def test_calibrated_scores_match_greatest_convex_minorant(spark, data_dir):
    scores = (
        run_sql(data_dir, f"SELECT * FROM {sql.VALID_SCORES}")
        .to_pandas()
        .set_index("score_id")
    )

    calibrated = (
        evaluation.calibrate_scores(spark, data_dir)
        .toPandas()
        .set_index("score_id")
        .calibrated_probability
    )

    assert sorted(calibrated.index) == sorted(scores.index)
    for _, group in scores.groupby("model_name"):
        outcomes = (group.label == "target")[
            group.label.isin(["target", "clutter"])
        ].groupby(group.p)
        cum_targets, cum_rows = (
            np.append(0, counts.cumsum())
            for counts in (outcomes.sum(), outcomes.size())
        )
        fitted, vertex = [], 0
        while vertex < len(cum_rows) - 1:
            slopes = (cum_targets[vertex + 1 :] - cum_targets[vertex]) / (
                cum_rows[vertex + 1 :] - cum_rows[vertex]
            )
            fitted += [slopes.min()] * (slopes.argmin() + 1)
            vertex = len(fitted)
        expected = (
            np.interp(group.p, outcomes.size().index, fitted)
            if fitted
            else np.full(len(group), np.nan)
        )
        np.testing.assert_allclose(calibrated[group.index], expected, atol=1e-9)


def test_daily_approx_roc_auc_is_within_error_bound(spark, data_dir):
    scores = run_sql(data_dir, f"SELECT * FROM {sql.EVALUABLE_SCORES}").to_pandas()
    daily_scores = dict(list(scores.groupby(["model_name", scores.scored_at.dt.date])))

    auc_rows = evaluation.roc_auc_approx(spark, data_dir).collect()

    assert len(auc_rows) == len(daily_scores)
    for model, day, target_rows, clutter_rows, approx_auc in auc_rows:
        targets, clutter = (
            daily_scores[model, day].query(f"label == '{label}'").p
            for label in ("target", "clutter")
        )
        assert (target_rows, clutter_rows) == (len(targets), len(clutter))
        exact_auc = (
            pairwise_auc(targets, clutter) if target_rows and clutter_rows else None
        )
        assert approx_auc == pytest.approx(exact_auc, abs=0.005)


def test_roc_auc_handles_tightly_clustered_scores(spark):
    is_target = col("id") % 3 == 0
    scores_df = spark.range(150_000).select(
        lit(date(2026, 3, 2)).alias("day"),
        when(is_target, "target").otherwise("clutter").alias("label"),
        (0.5 + (rand(1) + 0.3 * is_target.cast("int")) * 1e-12).alias(
            "target_probability"
        ),
    )
    by_label = scores_df.toPandas().groupby("label").target_probability
    exact_auc = pairwise_auc(
        by_label.get_group("target"), by_label.get_group("clutter")
    )

    assert curves.roc_auc(scores_df, ["day"]).first().roc_auc == pytest.approx(
        exact_auc, rel=1e-12
    )
    assert curves.roc_auc_approx(
        scores_df, ["day"]
    ).first().approx_auc == pytest.approx(exact_auc, abs=0.005)
