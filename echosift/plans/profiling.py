"""Query plans for profiling the detection archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from echosift.jobs.profile import run_profile
from echosift.ml.features import build_training_matrix
from echosift.operators import drift, profiling, separation
from echosift.operators.cleaning import normalize_returns
from echosift.operators.signatures import with_sea_state
from echosift.plans import sql
from echosift.plans.features import FEATURE_MATRIX_SQL, MODEL_FEATURES
from echosift.session import new_scratch_path
from echosift.sources.tables import (
    read_detections,
    labelled_detections,
    read_live_messages,
    read_table,
    table_path,
)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, proportion and alphabetical index of each observed label."""
    return profiling.class_distribution(read_table(spark, data_dir, "detections"))


CLASS_DISTRIBUTION_SQL = """
    SELECT label, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
        (row_number() OVER (ORDER BY label) - 1)::INT AS label_code
    FROM detections WHERE label IS NOT NULL GROUP BY label"""


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the archive in one row: class counts, exact track count, time range and column names."""
    raw_df = read_table(spark, data_dir, "detections")
    return profiling.dataset_stats(normalize_returns(raw_df)).withColumn(
        "column_names", lit(raw_df.columns)
    )


DATASET_STATS_SQL = f"""
    SELECT {sql.DATASET_STATISTICS}, (SELECT list(column_name) FROM (DESCRIBE detections)) AS column_names
    FROM {sql.DETECTIONS}"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measurement."""
    return profiling.describe(read_detections(spark, data_dir))


_DESCRIBE_ONE = """
    SELECT '{0}' AS measurement, count({0}) AS value_count, avg({0}) AS mean_value, stddev_samp({0}) AS std_value,
        min({0}) AS min_value, quantile_cont({0}, 0.25) AS q25, quantile_cont({0}, 0.5) AS q50,
        quantile_cont({0}, 0.75) AS q75, max({0}) AS max_value
    FROM archive"""
DESCRIBE_NUMERIC_SQL = f"WITH archive AS {sql.DETECTIONS} {sql.format_each(_DESCRIBE_ONE, separator=' UNION ALL ')}"


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate measurement quartiles per capture run, within a relative rank error of 0.001."""
    return profiling.describe_approx(read_detections(spark, data_dir), ["run_id"])


def histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of range, RCS, SNR and Doppler for each label."""
    return profiling.histogram_by_label(read_detections(spark, data_dir))


def _histogram_sql(values: str, bins: int) -> str:
    return f"""
        WITH cells AS (SELECT * FROM ({values}) WHERE x IS NOT NULL AND label IS NOT NULL),
        spans AS (
            SELECT label, measurement, min(x) = max(x) AS flat,
                min(x) - if(flat, 0.5, 0) AS lo, max(x) + if(flat, 0.5, 0) AS hi
            FROM cells GROUP BY label, measurement),
        bins AS (
            SELECT *, lo + bin_index * ((hi - lo) / {bins}) AS bin_low,
                if(bin_index = {bins - 1}, hi, lo + (bin_index + 1) * ((hi - lo) / {bins})) AS bin_high
            FROM (SELECT *, unnest(range({bins}))::INT AS bin_index FROM spans))
        SELECT label, measurement, bin_index, bin_low, bin_high,
            count(*) FILTER (
                if(flat, bin_index = {bins // 2}, x >= bin_low AND (x < bin_high OR bin_index = {bins - 1})))
                AS row_count
        FROM bins JOIN cells USING (label, measurement) GROUP BY ALL"""


HISTOGRAM_BY_LABEL_SQL = _histogram_sql(
    f"""SELECT label, unnest(['range_m', 'rcs_dbsm', 'snr_db', 'doppler_ms']) AS measurement,
            unnest([range_m, rcs_dbsm, snr_db, doppler_ms]) AS x
        FROM {sql.DETECTIONS}""",
    bins=50,
)


def azimuth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 36-bin histogram of detection azimuths."""
    return profiling.azimuth_histogram(read_detections(spark, data_dir))


_AZIMUTHS = (
    f"SELECT '' AS label, '' AS measurement, azimuth_deg AS x FROM {sql.DETECTIONS}"
)
AZIMUTH_HISTOGRAM_SQL = (
    f"SELECT * EXCLUDE (label, measurement) FROM ({_histogram_sql(_AZIMUTHS, bins=36)})"
)


def polar_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per 5 km range ring and 10 degree azimuth sector."""
    return profiling.polar_density(read_detections(spark, data_dir))


POLAR_DENSITY_SQL = f"""
    SELECT floor(range_m / 5000)::BIGINT AS ring, ((floor(azimuth_deg / 10) % 36 + 36) % 36)::INT AS sector,
        count(*) AS row_count, count(*) FILTER (label = 'target') AS target_rows,
        count(*) FILTER (label = 'clutter') AS clutter_rows, avg(rcs_dbsm) AS mean_rcs_dbsm
    FROM {sql.DETECTIONS} WHERE range_m >= 0 AND azimuth_deg IS NOT NULL GROUP BY ring, sector"""


def sea_state_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class proportions and RCS, Doppler and SNR statistics for clutter and targets in each sea state."""
    runs = read_table(spark, data_dir, "capture_runs")
    return profiling.sea_state_comparison(
        with_sea_state(labelled_detections(spark, data_dir), runs)
    )


SEA_STATE_COMPARISON_SQL = f"""
    SELECT sea_state, label, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY sea_state) AS share,
        avg(rcs_dbsm) AS rcs_mean, stddev_samp(rcs_dbsm) AS rcs_std,
        avg(doppler_ms) AS doppler_mean, stddev_samp(doppler_ms) AS doppler_std,
        avg(snr_db) AS snr_mean, stddev_samp(snr_db) AS snr_std
    FROM {sql.LABELLED} LEFT JOIN {sql.SEA_STATES} USING (run_id) GROUP BY sea_state, label"""


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each model feature alone separates targets from clutter, to detect label leakage."""
    matrix, stage = build_training_matrix(read_detections(spark, data_dir))
    return separation.feature_separation(matrix, stage.names)


FEATURE_SEPARATION_SQL = f"""
    WITH cells AS (
        SELECT y, unnest({list(MODEL_FEATURES)}) AS feature, unnest([{sql.format_each("{0}", MODEL_FEATURES)}]) AS x
        FROM ({FEATURE_MATRIX_SQL})),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS r
        FROM cells)
    SELECT feature, (sum(r * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
        avg(x) FILTER (y = 1) AS target_mean, avg(x) FILTER (y = 0) AS clutter_mean
    FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature) LEFT JOIN ranked USING (feature) GROUP BY feature"""


def distinct_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct track count per day and overall."""
    return profiling.distinct_tracks_approx(read_detections(spark, data_dir))


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive: write its overview, summary, class distribution and histograms, and return all metrics."""
    return run_profile(
        spark, table_path(data_dir, "detections"), new_scratch_path(spark, "profile")
    )


def _unpivot_statistics_sql(section: str, query: str, place: str, metrics: str) -> str:
    return f"""
        SELECT '{section}', {place}, unnest({metrics.split()}), unnest([{sql.format_each("{0}::DOUBLE", metrics.split())}])
        FROM ({query})"""


_OVERVIEW = f"SELECT *, target_detections / nullif(total_detections, 0) AS target_ratio FROM ({DATASET_STATS_SQL})"
_COUNTS = (
    "total_detections clutter_detections target_detections unique_tracks target_ratio"
)
_STATISTICS = "value_count mean_value std_value min_value q25 q50 q75 max_value"
_BIN = "bin_low bin_high row_count"
PROFILE_DATASET_SQL = f"""
    SELECT * FROM (
        {_unpivot_statistics_sql("overview", _OVERVIEW, "NULL, NULL, NULL", _COUNTS)}
        UNION ALL {_unpivot_statistics_sql("summary", DESCRIBE_NUMERIC_SQL, "NULL, measurement, NULL", _STATISTICS)}
        UNION ALL {_unpivot_statistics_sql("labels", CLASS_DISTRIBUTION_SQL, "label, NULL, NULL", "row_count share")}
        UNION ALL {_unpivot_statistics_sql("histogram", HISTOGRAM_BY_LABEL_SQL, "label, measurement, bin_index", _BIN)}
        UNION ALL {_unpivot_statistics_sql("histogram", AZIMUTH_HISTOGRAM_SQL, "NULL, 'azimuth_deg', bin_index", _BIN)}
    ) AS figures(section, label, measurement, bin_index, item, figure)"""


def measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's daily and overall drift (KS distance) between the live feed and labelled archive."""
    return drift.measurement_drift(
        labelled_detections(spark, data_dir), read_live_messages(spark, data_dir)
    )


_CELLS = f"unnest([{sql.format_each('{0!r}')}]) AS measurement, unnest([{sql.MEASUREMENT_COLUMNS}]) AS x"
MEASUREMENT_DRIFT_SQL = f"""
    WITH live AS (
        SELECT period, {_CELLS} FROM (SELECT *, unnest(['all', ts::DATE::VARCHAR]) AS period FROM {sql.MESSAGES})
        WHERE period IS NOT NULL),
    periods AS (SELECT period, measurement FROM live UNION SELECT 'all', unnest([{sql.format_each("{0!r}")}])),
    cells AS (
        SELECT period, measurement, x, 1 AS is_live FROM live
        UNION ALL SELECT period, measurement, x, 0
        FROM periods LEFT JOIN (SELECT {_CELLS} FROM {sql.LABELLED}) USING (measurement)),
    gaps AS (
        SELECT *, abs(
            count(x) FILTER (is_live = 1) OVER up_to / nullif(count(x) FILTER (is_live = 1) OVER whole, 0)
            - count(x) FILTER (is_live = 0) OVER up_to / nullif(count(x) FILTER (is_live = 0) OVER whole, 0)) AS gap
        FROM cells
        WINDOW whole AS (PARTITION BY period, measurement), up_to AS (PARTITION BY period, measurement ORDER BY x))
    SELECT period, measurement, count(x) FILTER (is_live = 0) AS training_count,
        count(x) FILTER (is_live = 1) AS live_count, count(*) FILTER (is_live = 1 AND x IS NULL) AS live_missing,
        max(gap) AS ks_distance
    FROM gaps GROUP BY period, measurement"""
