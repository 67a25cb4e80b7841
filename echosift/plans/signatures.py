"""Query plans that compare detections with the radar equation, the clutter model and vessel class signatures."""

from pyspark.sql import DataFrame, SparkSession

from echosift.operators import calibration, signatures
from echosift.plans import sql
from echosift.sources.tables import read_detections, read_table


def _read_detections_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_detections(spark, data_dir), read_table(spark, data_dir, "capture_runs")


def expected_snr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detection's expected SNR and residual from the simplified radar equation and its run's settings."""
    snr_df = signatures.with_expected_snr(*_read_detections_and_runs(spark, data_dir))
    return snr_df.select("detection_id", "expected_snr_db", "residual_db")


def _setting(name: str, default: float) -> str:
    return f"coalesce({sql.finite(f'radar_config.{name}')}, {default})"


_SNR_RESIDUALS = f"""(
    SELECT *,
        CASE WHEN range_m > 0 AND echo > 0 AND isfinite(echo) THEN 10 * log10(echo) - noise END AS expected_snr_db,
        snr_db - expected_snr_db AS residual_db
    FROM (
        SELECT *, {_setting("noise_figure", 3)} AS noise,
            {_setting("transmit_power", 25000)} * pow({_setting("antenna_gain", 35)}, 2)
                * pow(3e8 / nullif({_setting("frequency", 9.375e9)}, 0), 2) * pow(10, rcs_dbsm / 10)
                / nullif(64 * pow(pi(), 3) * pow(range_m, 4), 0) AS echo
        FROM {sql.DETECTIONS} LEFT JOIN capture_runs USING (run_id)))"""
EXPECTED_SNR_SQL = (
    f"SELECT detection_id, expected_snr_db, residual_db FROM {_SNR_RESIDUALS}"
)


def snr_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median offset between measured and expected target SNR, and its spread (MAD), per capture run."""
    return calibration.snr_calibration(*_read_detections_and_runs(spark, data_dir))


SNR_CALIBRATION_SQL = f"""
    SELECT run_id, count(residual_db) AS row_count, median(residual_db) AS offset_db, mad(residual_db) AS spread_db
    FROM capture_runs LEFT JOIN (SELECT run_id, residual_db FROM {_SNR_RESIDUALS} WHERE label = 'target') USING (run_id)
    GROUP BY run_id"""


def clutter_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detection's deviation from the sea clutter baseline for its range, bearing and sea state."""
    baseline_df = signatures.with_clutter_baseline(
        signatures.with_sea_state(*_read_detections_and_runs(spark, data_dir))
    )
    return baseline_df.select(
        "detection_id", "sea_state", "baseline_dbsm", "rcs_excess_db", "doppler_sigmas"
    )


CLUTTER_BASELINE_SQL = f"""
    SELECT detection_id, sea AS sea_state,
        CASE WHEN range_m > 0 THEN -40 - 20 * log10(range_m / 1000) + 2 * sea + 3 * cos(radians(azimuth_deg)) END
            AS baseline_dbsm,
        rcs_dbsm - baseline_dbsm AS rcs_excess_db, doppler_ms / (0.5 + 0.2 * sea) AS doppler_sigmas
    FROM (SELECT *, coalesce(sea_state, 3) AS sea FROM {sql.DETECTIONS} LEFT JOIN {sql.SEA_STATES} USING (run_id))"""


def fit_clutter_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit station-specific clutter baseline coefficients to the labelled clutter."""
    return calibration.fit_clutter_baseline(*_read_detections_and_runs(spark, data_dir))


def fit_clutter_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to clutter amplitude per sea state."""
    return calibration.fit_clutter_weibull(*_read_detections_and_runs(spark, data_dir))


def fit_clutter_k_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a K-distribution to clutter amplitude per sea state. The shape parameter indicates clutter spikiness."""
    return calibration.fit_clutter_k_distribution(
        *_read_detections_and_runs(spark, data_dir)
    )


def typical_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each detection's range, RCS, SNR and Doppler as typical of clutter, targets, both or neither."""
    return signatures.typical_range_check(read_detections(spark, data_dir))


TYPICAL_RANGE_CHECK_SQL = f"""
    WITH bands(parameter, clutter_low, clutter_high, target_low, target_high) AS (
        VALUES ('range_km', 0.5, 30, 2, 25), ('rcs_dbsm', -50, -20, 5, 50), ('snr_db', -5, 10, 10, 40),
               ('doppler_abs', 0, 2, 2, 30)),
    cells AS (
        SELECT detection_id, unnest(['range_km', 'rcs_dbsm', 'snr_db', 'doppler_abs']) AS parameter,
            unnest([range_m / 1000, rcs_dbsm, snr_db, abs(doppler_ms)]) AS parameter_value
        FROM {sql.DETECTIONS})
    SELECT cells.*, ['neither', 'clutter', 'target', 'both'][
        1 + (parameter_value BETWEEN clutter_low AND clutter_high)::INT
        + 2 * (parameter_value BETWEEN target_low AND target_high)::INT] AS verdict
    FROM cells JOIN bands USING (parameter)"""


def vessel_class_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vessel classes consistent with each track's RCS and radial speed."""
    return signatures.vessel_class_candidates(read_detections(spark, data_dir))


_CLASSES = """(
    VALUES ('small_boat', 5, 15, 25), ('fishing_vessel', 15, 25, 15), ('cargo_ship', 30, 45, 20),
           ('tanker', 35, 50, 16), ('cruise_ship', 40, 55, 25), ('naval_vessel', 20, 35, 35)
    ) AS classes(class_name, low, high, knots)"""
_SIGNATURES = f"""(
    SELECT track_id, count(*) AS row_count, avg(rcs_dbsm) AS mean_rcs_dbsm, max(abs(doppler_ms)) AS max_doppler_ms
    FROM {sql.DETECTIONS} WHERE track_id IS NOT NULL GROUP BY track_id)"""
VESSEL_CLASS_CANDIDATES_SQL = f"""
    SELECT track_id, mean_rcs_dbsm, max_doppler_ms,
        coalesce(list(class_name ORDER BY class_name) FILTER (class_name IS NOT NULL), []) AS candidates
    FROM {_SIGNATURES} LEFT JOIN {_CLASSES}
        ON mean_rcs_dbsm BETWEEN low AND high AND max_doppler_ms <= knots * 0.514444::DOUBLE
    GROUP BY track_id, mean_rcs_dbsm, max_doppler_ms"""


def declared_class_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each registered vessel's radar signature matches its declared type."""
    return signatures.declared_class_check(
        read_table(spark, data_dir, "track_starts"), read_detections(spark, data_dir)
    )


DECLARED_CLASS_CHECK_SQL = f"""
    SELECT track_id, vessel_type, coalesce(row_count, 0) AS row_count, mean_rcs_dbsm, max_doppler_ms,
        CASE WHEN class_name IS NULL THEN 'unknown_type'
             WHEN mean_rcs_dbsm IS NULL OR max_doppler_ms IS NULL THEN 'not_measured'
             WHEN mean_rcs_dbsm BETWEEN low AND high AND max_doppler_ms <= knots * 0.514444::DOUBLE THEN 'consistent'
             WHEN mean_rcs_dbsm NOT BETWEEN low AND high THEN 'wrong_rcs' ELSE 'too_fast' END AS verdict
    FROM track_starts LEFT JOIN {_SIGNATURES} USING (track_id) LEFT JOIN {_CLASSES} ON class_name = vessel_type"""


def fit_vessel_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station-specific RCS and speed ranges for each declared vessel class."""
    vessels, reports = (
        read_table(spark, data_dir, name) for name in ("track_starts", "motion_reports")
    )
    return calibration.fit_vessel_classes(
        vessels, read_detections(spark, data_dir), reports
    )


FIT_VESSEL_CLASSES_SQL = f"""
    WITH traits AS (
        SELECT track_id, 'rcs_dbsm' AS trait, mean_rcs_dbsm AS x FROM {_SIGNATURES}
        UNION ALL
        SELECT track_id, 'speed_knots', avg(speed_ms) / 0.514444::DOUBLE
        FROM (SELECT DISTINCT * FROM motion_reports) WHERE isfinite(speed_ms) GROUP BY track_id)
    SELECT vessel_type, trait, count(*) AS vessels,
        quantile_cont(x, 0.1) AS band_low, quantile_cont(x, 0.5) AS typical, quantile_cont(x, 0.9) AS band_high
    FROM traits JOIN track_starts USING (track_id) JOIN {_CLASSES} ON class_name = vessel_type
    WHERE x IS NOT NULL GROUP BY vessel_type, trait"""
