"""Small test cases with hand-computed expected results, independent of the reference SQL."""

from datetime import datetime

import pyarrow as pa
import pytest
from echosift.plans import evaluation, motion, profiling
from tests import station


@pytest.fixture
def tables(tmp_path):
    """Return a writer for partially specified tables. IDs default to the row index; other omitted columns are null."""

    def write_tables(**columns_by_table: dict[str, list]) -> str:
        schemas = {
            name: table.schema for name, table in station.awkward_tables().items()
        }
        arrow_tables = {}
        for name, columns in columns_by_table.items():
            rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
            rows_with_ids = [
                {schemas[name].names[0]: row_id} | row
                for row_id, row in enumerate(rows)
            ]
            arrow_tables[name] = pa.Table.from_pylist(rows_with_ids, schemas[name])
        return station.write(arrow_tables, tmp_path)

    return write_tables


def scores(probabilities: list[float], labels: list[str | None]) -> dict[str, list]:
    return {
        "model_name": ["m"] * len(labels),
        "target_probability": probabilities,
        "label": labels,
    }


def test_roc_auc_counts_ties_as_half(spark, tables):
    data_dir = tables(
        score_log=scores(
            [0.1, 0.5, 0.5, 0.9], ["clutter", "clutter", "target", "target"]
        )
    )

    assert evaluation.roc_auc(spark, data_dir).collect() == [("m", 2, 2, 0.875)]


def test_calibration_pools_adjacent_violators_and_interpolates(spark, tables):
    data_dir = tables(
        score_log=scores(
            [0.1, 0.2, 0.3, 0.4, 0, 0.15, 0.25, 1],
            ["clutter", "target"] * 2 + [None] * 4,
        )
    )

    result = evaluation.calibrate_scores(spark, data_dir).orderBy("score_id").collect()

    assert [row.calibrated_probability for row in result] == pytest.approx(
        [0, 0.5, 0.5, 1, 0, 0.25, 0.5, 1]
    )


def test_track_ends_at_first_position_outside_coverage(spark, tables):
    reports = {
        "track_id": ["a"] * 4,
        "reported_at": [datetime(2026, 3, 2)] * 4,
        "heading_deg": [0.0] * 4,
    }
    data_dir = tables(
        track_starts={
            "track_id": ["a"],
            "start_range_m": [48_000.0],
            "start_azimuth_deg": [0.0],
        },
        motion_reports=reports
        | {"speed_ms": [1000.0, 1000.0, 1.0, -2001.0], "dt_s": [1.0] * 4},
    )

    assert sorted(
        row.range_m for row in motion.coverage_cutoff(spark, data_dir).collect()
    ) == [49_000, 50_000]


def test_histogram_assigns_constant_values_to_middle_bin(spark, tables):
    data_dir = tables(
        detections={
            "azimuth_deg": [7.0] * 3,
            "snr_db": [7.0] * 3,
            "label": ["target"] * 3,
        }
    )

    for query, middle_index in {
        profiling.azimuth_histogram: 18,
        profiling.histogram_by_label: 25,
    }.items():
        (nonempty_bin,) = query(spark, data_dir).filter("row_count > 0").collect()

        assert (
            nonempty_bin.bin_index,
            nonempty_bin.bin_low,
            nonempty_bin.row_count,
        ) == (middle_index, 7, 3)


def test_drift_equals_kolmogorov_smirnov_statistic(spark, tables):
    data_dir = tables(
        detections={"snr_db": [1.0, 2.0, 2.0, 4.0], "label": ["target"] * 4},
        live_returns={"snr_db": [2.0, 3.0, None]},
    )

    drift = {
        row.measurement: row
        for row in profiling.measurement_drift(spark, data_dir).collect()
    }

    assert drift["snr_db"] == ("all", "snr_db", 4, 2, 1, 0.25) and drift["range_m"] == (
        "all",
        "range_m",
        0,
        0,
        3,
        None,
    )
