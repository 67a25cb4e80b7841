"""Query plans for engineering and scaling detection and track features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echosift.functions import features
from echosift.ml import features as model_features
from echosift.ml import scaling
from echosift.operators import tracks
from echosift.operators.features import azimuth_span, engineer_features
from echosift.operators.layout import alias_columns
from echosift.plans import sql
from echosift.session import new_scratch_path
from echosift.sources.tables import (
    read_detections,
    labelled_detections,
    read_live_messages,
)
from echosift.sources.track_table import read_by_track, write_by_track

MODEL_FEATURES = (
    *model_features.ROW_FEATURES,
    *model_features.TIME_FEATURES,
    *tracks.PROFILE_COLUMNS,
)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection's UTC timestamp, hour, day of week and time-of-day category."""
    return read_detections(spark, data_dir).select(
        "detection_id", "ts", *alias_columns(features.time_features())
    )


_TIME = """
    hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week,
    CASE WHEN hour(ts) >= 18 THEN 'evening' WHEN hour(ts) >= 12 THEN 'afternoon' WHEN hour(ts) >= 6 THEN 'morning'
         ELSE 'night' END AS time_of_day"""
TIME_FEATURES_SQL = f"SELECT detection_id, ts, {_TIME} FROM {sql.DETECTIONS}"


def range_doppler_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detection's range bin and Doppler category, their fixed encodings, and magnitude features."""
    columns = {
        **features.range_features(),
        **features.doppler_features(),
        "elevation_abs": F.abs("elevation_deg"),
    }
    return read_detections(spark, data_dir).select(
        "detection_id", *alias_columns(columns)
    )


_RANGE = f"""
    range_m / 1000 AS range_km, {sql.RANGE_BIN} AS range_bin,
    coalesce(list_position(['long', 'medium', 'short', 'very_long'], range_bin) - 1, 4) AS range_bin_encoded"""
_DOPPLER = """
    abs(doppler_ms) AS doppler_abs,
    CASE WHEN doppler_abs < 1 THEN 'stationary' WHEN doppler_abs < 5 THEN 'slow' WHEN doppler_abs < 15 THEN 'medium'
         ELSE 'fast' END AS doppler_category,
    list_position(['fast', 'medium', 'slow', 'stationary'], doppler_category) - 1 AS doppler_category_encoded"""
RANGE_DOPPLER_FEATURES_SQL = f"""
    SELECT detection_id, {_RANGE}, {_DOPPLER}, abs(elevation_deg) AS elevation_abs FROM {sql.DETECTIONS}"""


def signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detection's linear RCS and SNR, their ratios, and range-normalised RCS."""
    columns = {**features.signal_features(), **features.interaction_features()}
    return (
        read_detections(spark, data_dir)
        .select("detection_id", *alias_columns(columns))
        .drop("elevation_abs")
    )


_SIGNAL = f"""
    {sql.finite("pow(10, rcs_dbsm / 10)")} AS rcs_linear, {sql.finite("pow(10, snr_db / 10)")} AS snr_linear,
    {sql.finite("rcs_linear / nullif(snr_linear + 1e-10, 0)")} AS power_ratio,
    CASE WHEN range_m > 0 THEN rcs_dbsm + 40 * log10(range_m / 1000) END AS rcs_range_normalized"""
_INTERACTIONS = f"""
    {sql.finite("rcs_dbsm / nullif(snr_db + 1e-10, 0)")} AS rcs_snr_ratio,
    {sql.finite("range_m / 1000 * abs(doppler_ms)")} AS range_doppler_product"""
SIGNAL_FEATURES_SQL = (
    f"SELECT detection_id, {_SIGNAL}, {_INTERACTIONS} FROM {sql.DETECTIONS}"
)


def azimuth_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin detections into eight equal-width sectors spanning the azimuth range of the whole archive."""
    detections_df = read_detections(spark, data_dir)
    return detections_df.select(
        "detection_id",
        features.azimuth_sector(*azimuth_span(detections_df)).alias("azimuth_sector"),
    )


def _with_span_sql(rows: str, fit_rows: str) -> str:
    min_sql, max_sql = (
        f"(SELECT {agg_func}(azimuth_deg) FROM {fit_rows})"
        for agg_func in ("min", "max")
    )
    return f"(SELECT *, {min_sql} AS lo, {max_sql} AS hi FROM {rows})"


_SECTOR = f"""
    CASE WHEN lo = hi AND azimuth_deg = lo THEN 3
    ELSE {sql.format_each("(lo + {0} * ((hi - lo) / 8) < azimuth_deg)::INT", "1234567", " + ")} END AS azimuth_sector"""
AZIMUTH_SECTOR_SQL = f"SELECT detection_id, {_SECTOR} FROM {_with_span_sql(sql.DETECTIONS, sql.DETECTIONS)}"


def track_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's measurement statistics, length, consistency and mobility."""
    return tracks.track_profile(read_detections(spark, data_dir))


def _track_profiles_sql(rows: str, track_key: str) -> str:
    return f"(SELECT {track_key}, {sql.TRACK_STATISTICS} FROM {rows} WHERE {track_key} IS NOT NULL GROUP BY {track_key})"


TRACK_PROFILE_SQL = f"SELECT * FROM {_track_profiles_sql(sql.DETECTIONS, 'track_id')}"


def track_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each detection with the profile of its whole track."""
    enriched_df = tracks.with_track_profile(read_detections(spark, data_dir))
    return enriched_df.select("detection_id", "track_id", *tracks.PROFILE_COLUMNS)


TRACK_ENRICH_SQL = f"""
    SELECT * FROM (SELECT detection_id, track_id FROM detections) LEFT JOIN ({TRACK_PROFILE_SQL}) USING (track_id)"""


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add time, spatial, signal, track and dataset-level features to each detection."""
    return engineer_features(read_detections(spark, data_dir))


def _engineered_features_sql(rows: str, track_key: str, fit_rows: str) -> str:
    return f"""(
        SELECT returns.* EXCLUDE (lo, hi), {_TIME}, {_RANGE}, {_SECTOR}, {_DOPPLER}, {_SIGNAL},
            profiles.* EXCLUDE ({track_key}), {_INTERACTIONS}, abs(elevation_deg) AS elevation_abs
        FROM {_with_span_sql(rows, fit_rows)} AS returns LEFT JOIN {_track_profiles_sql(rows, track_key)} AS profiles USING ({track_key}))"""


ENGINEERED_FEATURES_SQL = f"""
    SELECT *, (SELECT 1 / (1 + var_samp(rcs_dbsm)) FROM {sql.DETECTIONS}) AS rcs_stability
    FROM {_engineered_features_sql(sql.DETECTIONS, "track_id", sql.DETECTIONS)}"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: 41 features in fixed order and the encoded label for each labelled detection."""
    matrix_df, feature_stage = model_features.build_feature_matrix(
        read_detections(spark, data_dir)
    )
    return matrix_df.select("detection_id", *feature_stage.names, "y")


_FILLED = sql.format_each("coalesce({0}, 0)::DOUBLE AS {0}", MODEL_FEATURES)
FEATURE_MATRIX_SQL = f"""
    SELECT detection_id, {_FILLED}, (label = 'target')::INT AS y
    FROM {_engineered_features_sql(sql.LABELLED, "track_id", sql.LABELLED)}"""


def bucketed_track_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `track_profile` from detections bucketed by track, so only long tracks need a shuffle."""
    return tracks.track_profile(_load_bucketed_detections(spark, data_dir))


BUCKETED_TRACK_PROFILE_SQL = TRACK_PROFILE_SQL


def bucketed_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `feature_matrix` from detections bucketed by track, which avoids shuffling detection rows."""
    matrix_df, feature_stage = model_features.build_feature_matrix(
        _load_bucketed_detections(spark, data_dir)
    )
    return matrix_df.select("detection_id", *feature_stage.names, "y")


BUCKETED_FEATURE_MATRIX_SQL = FEATURE_MATRIX_SQL


def _load_bucketed_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_scratch_path(spark, "by-track")
    write_by_track(read_detections(spark, data_dir), path)
    return read_by_track(spark, path)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each live message independently, with azimuth sectors fitted on labelled detections."""
    feature_stage = model_features.FeatureBuilder("row").fit(
        labelled_detections(spark, data_dir)
    )
    return feature_stage.transform(read_live_messages(spark, data_dir)).select(
        "message_id", *feature_stage.names
    )


SCORING_FEATURES_SQL = f"SELECT message_id, {_FILLED} FROM {_engineered_features_sql(sql.MESSAGES, 'message_id', sql.LABELLED)}"


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each model feature over the labelled detections."""
    return scaling.scaler_statistics(feature_matrix(spark, data_dir), MODEL_FEATURES)


SCALER_STATISTICS_SQL = f"""
    WITH names AS (SELECT unnest({list(MODEL_FEATURES)}) AS feature, unnest(range(41))::INT AS feature_index),
    cells AS (SELECT unnest({list(MODEL_FEATURES)}) AS feature, unnest([{sql.format_each("{0}", MODEL_FEATURES)}]) AS x
              FROM ({FEATURE_MATRIX_SQL}))
    SELECT feature, feature_index, count(x) AS row_count, avg(x) AS mean_value,
        if(min(x) = max(x), 1, stddev_pop(x)) AS scale_value
    FROM names LEFT JOIN cells USING (feature) GROUP BY feature, feature_index"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise live message features with a scaler fitted on the labelled detections."""
    scaler = scaling.PopulationScaler(MODEL_FEATURES).fit(
        feature_matrix(spark, data_dir)
    )
    return scaler.transform(scoring_features(spark, data_dir))


STANDARD_SCALE_SQL = f"""
    SELECT message_id, {sql.format_each("({0} - fitted['{0}'][1]) / fitted['{0}'][2] AS {0}", MODEL_FEATURES)}
    FROM (
        SELECT *, (SELECT map(list(feature), list([mean_value, scale_value])) FROM ({SCALER_STATISTICS_SQL})) AS fitted
        FROM ({SCORING_FEATURES_SQL}))"""
