"""Track-level statistics over conformed detections.

The many column expressions here are Spark SQL strings, which need one JVM call each instead of one per operator.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64

from echosift.functions.numbers import finite_or_null_sql
from echosift.operators.ordering import SLICE_COLUMN, SlicedOrder
from echosift.operators.skew import is_hot_key
from echosift.schema import MEASUREMENTS

# Statistics included in the track profile for each measurement.
TRACK_STATISTICS = {
    "range_m": ("mean", "std", "min", "max"),
    "azimuth_deg": ("mean", "std"),
    "elevation_deg": ("mean", "std"),
    "doppler_ms": ("mean", "std", "min", "max"),
    "rcs_dbsm": ("mean", "std", "min", "max"),
    "snr_db": ("mean", "std"),
}

PROFILE_COLUMNS = (
    *(
        f"track_{name}_{statistic}"
        for name, statistics in TRACK_STATISTICS.items()
        for statistic in statistics
    ),
    "track_length",
    "track_consistency",
    "track_mobility",
)

# Salt column: a hash that spreads hot-track and untracked rows across partitions. Null for all other rows.
TRACK_SALT = "_track_salt"

_UNSLICED = -1


def filter_tracked(df: DataFrame) -> DataFrame:
    """Keep the detections that belong to a track."""
    return df.filter(col("track_id").isNotNull())


def track_profile(df: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame into one profile row per track.

    Uses the sample standard deviation. Azimuth is averaged arithmetically, so 359 and 1 give 180.
    """
    df = filter_tracked(df)
    profile_aggs = _exprs_to_columns(_profile_agg_exprs())
    if TRACK_SALT not in df.columns:
        return df.groupBy("track_id").agg(*profile_aggs)
    is_hot = col(TRACK_SALT).isNotNull()
    unsalted_profiles = (
        df.filter(~is_hot)
        .groupBy("track_id", TRACK_SALT)
        .agg(*profile_aggs)
        .drop(TRACK_SALT)
    )
    return unsalted_profiles.union(
        df.filter(is_hot).groupBy("track_id").agg(*profile_aggs)
    )


def salt_hot_tracks(df: DataFrame, is_hot: Column | None = None) -> DataFrame:
    """Add `TRACK_SALT` to spread tracks too large for one task. Pass ``is_hot`` to reuse a `find_hot_keys` result."""
    is_hot = is_hot_key(filter_tracked(df), ["track_id"]) if is_hot is None else is_hot
    hash_columns = [
        name
        for name in ("detection_id", "message_id", *MEASUREMENTS)
        if name in df.columns
    ]
    return df.withColumn(
        TRACK_SALT, when(is_hot | col("track_id").isNull(), xxhash64(*hash_columns))
    )


def with_track_profile(df: DataFrame, is_hot: Column | None = None) -> DataFrame:
    """Add the full track profile to each detection. Untracked detections get nulls.

    Most tracks have one detection, so a profile table has nearly as many rows as the input and is three times as wide.
    A window shuffles only the narrow input, once. The few tracks too large for a window are spread across all tasks
    by `salt_hot_tracks`, unless the input is already salted, and get their profiles from a broadcast join.
    """
    df = df.drop(*PROFILE_COLUMNS)
    salted = df if TRACK_SALT in df.columns else salt_hot_tracks(df, is_hot)
    # Spark re-evaluates a window function at every reference, so project each one to a column before using it.
    over = f"OVER (PARTITION BY track_id, {TRACK_SALT})"
    stats = ("mean", "std", "min", "max")
    stat_exprs = {
        f"_own_{name}_{stat}": f"{stat}({name}) {over}"
        for name in TRACK_STATISTICS
        for stat in stats
    }
    stats_df = salted.select(
        "*", *_exprs_to_columns(stat_exprs | {"_own_length": f"count(*) {over}"})
    )
    profile_exprs = _build_profile_exprs(
        lambda name, stat: f"_own_{name}_{stat}", "_own_length"
    )
    windowed = stats_df.select(
        "*",
        *_exprs_to_columns(
            {f"_own_{name}": expr for name, expr in profile_exprs.items()}
        ),
    )
    output_exprs = {
        name: f"if({TRACK_SALT} IS NULL, _own_{name}, {name})"
        for name in PROFILE_COLUMNS
    }
    hot_profiles = broadcast(
        track_profile(salted.filter(col(TRACK_SALT).isNotNull()).drop(TRACK_SALT))
    )
    return windowed.join(hot_profiles, "track_id", "left").select(
        *df.columns, *_exprs_to_columns(output_exprs)
    )


def with_track_history(
    df: DataFrame, known: DataFrame | None = None, order_by: str = "detection_id"
) -> DataFrame:
    """Add the cumulative track profile, up to and including each detection. Untracked detections get nulls.

    ``known`` holds the `track_moments` of all earlier detections. A long track is split into slices, each of which is
    aggregated in its own window partition and merged with the moments of everything preceding it.
    """
    df = df.drop(*PROFILE_COLUMNS)
    order = SlicedOrder.sampled(filter_tracked(df), ["track_id"], [order_by])
    is_sliced = order.may_span_slices
    slice_keys = ["track_id", SLICE_COLUMN]
    sliced = order.sliced(filter_tracked(df)).withColumn(
        SLICE_COLUMN, when(is_sliced, col(SLICE_COLUMN)).otherwise(_UNSLICED)
    )
    history = (track_moments(df.limit(0)) if known is None else known).withColumn(
        SLICE_COLUMN, lit(_UNSLICED)
    )
    slice_moments = (
        sliced.filter(is_sliced)
        .groupBy(*slice_keys)
        .agg(*_exprs_to_columns(_moments()))
        .unionByName(history.filter(is_sliced))
    )
    prior_moments = _preceding_moments(slice_moments).unionByName(
        history.filter(~is_sliced)
    )

    running_exprs = _moments(
        f"OVER (PARTITION BY track_id, {SLICE_COLUMN} ORDER BY `{order_by}` ROWS UNBOUNDED PRECEDING)"
    )
    running_moments = sliced.select(
        *slice_keys,
        struct(*df.columns).alias("_return"),
        *_exprs_to_columns(running_exprs),
    )
    merged = _merged(running_moments, prior_moments, slice_keys, "_return")
    enriched = merged.select(
        "_return.*", *_exprs_to_columns(_profile_exprs_from_moments())
    )
    return enriched.unionByName(
        df.filter(col("track_id").isNull()), allowMissingColumns=True
    )


def with_singleton_profile(df: DataFrame) -> DataFrame:
    """Add profile columns, treating each detection as a single-row track. Requires no shuffle or state."""
    profile_exprs = _build_profile_exprs(
        lambda name, stat: "double(NULL)" if stat == "std" else name, length="1L"
    )
    return df.drop(*PROFILE_COLUMNS).select("*", *_exprs_to_columns(profile_exprs))


def track_moments(df: DataFrame) -> DataFrame:
    """Compute mergeable aggregates per track: counts, means, sums of squared deviations, min/max and time bounds."""
    return filter_tracked(df).groupBy("track_id").agg(*_exprs_to_columns(_moments()))


def merge_moments(new: DataFrame, known: DataFrame) -> DataFrame:
    """Merge the ``known`` moments into each track in ``new``, using the pairwise update of Chan, Golub and LeVeque."""
    return _merged(new, known, ["track_id"], "track_id")


def profile_from_moments(moments: DataFrame) -> DataFrame:
    """Convert moments to profiles, including each track's first and last timestamp."""
    return moments.select(
        "track_id",
        *_exprs_to_columns(_profile_exprs_from_moments()),
        "first_ts",
        "last_ts",
    )


def _moments(over: str = "") -> dict[str, str]:
    moments = {
        "track_length": f"count(*) {over}",
        "first_ts": f"min(ts) {over}",
        "last_ts": f"max(ts) {over}",
    }
    for name in MEASUREMENTS:
        moments |= {
            f"{name}_{stat}": f"{stat}({name}) {over}"
            for stat in ("count", "mean", "min", "max")
        }
        moments[f"{name}_squares"] = f"var_pop({name}) {over} * count({name}) {over}"
    return moments


def _preceding_moments(slice_moments: DataFrame) -> DataFrame:
    """For each slice of a track, combine the moments of all preceding slices.

    Means are shifted by the track's first mean to limit catastrophic cancellation when subtracting squares.
    """
    window = f"OVER (PARTITION BY track_id ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND {{}})"
    over_running = window.format("CURRENT ROW")
    over_preceding = window.format("1 PRECEDING")
    origins = {
        f"{name}_origin": f"first({name}_mean, true) {over_running}"
        for name in MEASUREMENTS
    }
    agg_funcs = {"track_length": "sum", "first_ts": "min", "last_ts": "max"}
    moments = {}
    for name in MEASUREMENTS:
        agg_funcs |= {
            f"{name}_count": "sum",
            f"{name}_min": "min",
            f"{name}_max": "max",
        }
        delta = f"({name}_mean - {name}_origin)"
        shifted_sum = f"sum({name}_count * {delta}) {over_preceding}"
        shifted_mean = f"try_divide({shifted_sum}, sum({name}_count) {over_preceding})"
        shifted_squares = (
            f"sum({name}_squares + {name}_count * {delta} * {delta}) {over_preceding}"
        )
        moments[f"{name}_mean"] = f"{name}_origin + {shifted_mean}"
        moments[f"{name}_squares"] = (
            f"greatest({shifted_squares} - {shifted_sum} * {shifted_mean}, 0D)"
        )
    moments |= {
        column: f"{agg_func}({column}) {over_preceding}"
        for column, agg_func in agg_funcs.items()
    }
    return slice_moments.select("*", *_exprs_to_columns(origins)).select(
        "track_id", SLICE_COLUMN, *_exprs_to_columns(moments)
    )


def _merged(
    new: DataFrame, known: DataFrame, on: list[str], keep_column: str
) -> DataFrame:
    def pair_sql(column: str) -> str:
        return f"new.{column}, known.{column}"

    def null_safe_sum(column: str) -> str:
        return f"coalesce(new.{column} + known.{column}, {pair_sql(column)})"

    exprs = {
        "track_length": null_safe_sum("track_length"),
        "first_ts": f"least({pair_sql('first_ts')})",
        "last_ts": f"greatest({pair_sql('last_ts')})",
    }
    for name in MEASUREMENTS:
        count, mean, low, high, squares = (
            f"{name}_{stat}" for stat in ("count", "mean", "min", "max", "squares")
        )
        delta = f"(new.{mean} - known.{mean})"
        new_weight = f"try_divide(new.{count}, new.{count} + known.{count})"
        exprs |= {
            count: null_safe_sum(count),
            mean: f"coalesce(known.{mean} + {delta} * {new_weight}, {pair_sql(mean)})",
            low: f"least({pair_sql(low)})",
            high: f"greatest({pair_sql(high)})",
            squares: f"{null_safe_sum(squares)} + coalesce({delta} * {delta} * known.{count} * {new_weight}, 0D)",
        }
    return (
        new.alias("new")
        .join(known.hint("merge").alias("known"), on, "left")
        .select(keep_column, *_exprs_to_columns(exprs))
    )


def _profile_exprs_from_moments() -> dict[str, str]:
    def get_stat_sql(name: str, stat: str) -> str:
        return (
            f"sqrt(try_divide({name}_squares, {name}_count - 1))"
            if stat == "std"
            else f"{name}_{stat}"
        )

    return _build_profile_exprs(get_stat_sql, "track_length")


def _profile_agg_exprs() -> dict[str, str]:
    # Each statistic name is also a Spark SQL aggregate function; ``std`` is the sample standard deviation.
    return _build_profile_exprs(lambda name, stat: f"{stat}({name})", "count(*)")


def _build_profile_exprs(
    get_stat_sql: Callable[[str, str], str], length: str
) -> dict[str, str]:
    """Build the SQL expression for each profile column from ``get_stat_sql(measurement, statistic)``."""
    exprs = {}
    for name, stats in TRACK_STATISTICS.items():
        low = get_stat_sql(name, "min")
        high = get_stat_sql(name, "max")
        # Merging partial aggregates introduces rounding error, so force std to zero when all values are equal.
        std = finite_or_null_sql(
            f"{get_stat_sql(name, 'std')} * double({low} <> {high})"
        )
        stat_exprs = {
            "mean": finite_or_null_sql(get_stat_sql(name, "mean")),
            "std": std,
            "min": low,
            "max": high,
        }
        exprs |= {f"track_{name}_{stat}": stat_exprs[stat] for stat in stats}
    mobility = exprs["track_doppler_ms_std"]
    consistency = f"({exprs['track_rcs_dbsm_std']} + {mobility}) / 2"
    return exprs | {
        "track_length": length,
        "track_consistency": consistency,
        "track_mobility": mobility,
    }


def _exprs_to_columns(expressions: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]
