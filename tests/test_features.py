from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from echosift.functions import features
from echosift.functions.times import format_iso, parse_iso
from echosift.ml.features import FeatureBuilder, build_feature_matrix
from echosift.ml.scaling import PopulationScaler, PopulationScalerModel
from echosift.operators.cleaning import normalize_returns
from echosift.operators.features import engineer_features
from echosift.operators.signatures import (
    with_clutter_baseline,
    with_expected_snr,
    with_sea_state,
)
from echosift.plans import datasets
from echosift.plans import features as queries
from echosift.schema import MEASUREMENTS
from tests.compare import assert_same, physical_plan, collect_rows


@pytest.fixture(scope="module")
def large_vessel(spark):
    row = (
        1,
        "ship",
        15000.0,
        45.0,
        0.2,
        8.5,
        35.0,
        25.0,
        "2024-01-01T12:00:00Z",
        "target",
    )
    return normalize_returns(
        spark.createDataFrame(
            [row], ["detection_id", "track_id", *MEASUREMENTS, "ts_iso", "label"]
        )
    )


def test_engineered_features_match_hand_computed_values(large_vessel):
    (row,) = collect_rows(engineer_features(large_vessel))

    expected = {
        "hour_of_day": 12,
        "day_of_week": 0,
        "time_of_day": "afternoon",
        "range_bin": "medium",
        "range_bin_encoded": 1,
        "azimuth_sector": 3,
        "doppler_category": "medium",
        "doppler_category_encoded": 1,
        "rcs_linear": 3162.27766,
        "power_ratio": 10,
        "rcs_range_normalized": 82.04365,
        "rcs_snr_ratio": 1.4,
        "range_doppler_product": 127.5,
        "track_length": 1,
        "track_rcs_dbsm_max": 35,
        "track_mobility": None,
        "rcs_stability": None,
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize(
    "span, expected",
    [
        ((0.0, 360.0), [0, 0, 0, 1, 7, 7, None]),
        ((45.0, 45.0), [0, 0, 3, 7, 7, 7, None]),
        ((None, None), [None] * 7),
    ],
)
def test_azimuth_sector_boundaries(spark, span, expected):
    values = (-9.0, 0.0, 45.0, 45.01, 360.0, 400.0, None)
    azimuths_df = spark.createDataFrame([(value,) for value in values], ["azimuth_deg"])

    assert [
        row[0] for row in azimuths_df.select(features.azimuth_sector(*span)).collect()
    ] == expected


@pytest.mark.parametrize(
    "absent, count",
    [((), 41), (("ts",), 39), (("track_id",), 20), (("ts", "track_id"), 18)],
)
def test_skips_features_with_missing_input_columns(large_vessel, absent, count):
    features_df, stage = build_feature_matrix(large_vessel.drop(*absent))

    assert len(stage.names) == count
    assert None not in features_df.select(stage.names).first()
    columns = engineer_features(large_vessel.drop(*absent)).columns
    assert ("hour_of_day" in columns, "track_length" in columns) == (
        "ts" not in absent,
        "track_id" not in absent,
    )


def test_rejects_unknown_track_context(large_vessel):
    with pytest.raises(ValueError, match="track context"):
        FeatureBuilder("fleet").fit(large_vessel)


def test_reloaded_scaler_applies_transform_and_inverse(spark, tmp_path):
    train_df = spark.createDataFrame([(1.0, 0.1), (3.0, 0.1)], ["varied", "constant"])
    test_df = spark.createDataFrame([(5.0, 2.1)], train_df.columns)
    PopulationScaler(train_df.columns).fit(train_df).save(str(tmp_path / "scaler"))

    scaler = PopulationScalerModel.load(str(tmp_path / "scaler"))

    assert tuple(scaler.transform(test_df).first()) == pytest.approx((3.0, 2.0))
    assert_same(scaler.inverse(scaler.transform(test_df)), test_df)


def test_scaler_fitted_on_empty_input_returns_nulls(spark):
    df = spark.createDataFrame([(5.0, 2.1)], ["a", "b"])

    assert PopulationScaler(df.columns).fit(df.filter("a < 0")).transform(
        df
    ).collect() == [(None, None)]


def test_features_can_be_recomputed_from_feature_table(large_vessel):
    expected, stage = build_feature_matrix(large_vessel)

    assert_same(
        stage.transform(engineer_features(large_vessel)).select(stage.names),
        expected.select(stage.names),
    )


_TIME_ZONES = st.integers(-1439, 1439).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1), timezones=_TIME_ZONES),
        min_size=30,
    )
)
def test_iso_timestamp_parsing_and_formatting_match_python(spark, timestamps):
    df = spark.createDataFrame(
        [(ts.isoformat().replace("+00:00", "Z"),) for ts in timestamps], ["text"]
    )

    formatted = [
        row[0] for row in df.select(format_iso(parse_iso(col("text")))).collect()
    ]

    assert formatted == [
        ts.astimezone(UTC).isoformat().replace("+00:00", "Z") for ts in timestamps
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    time_features_df = queries.time_features(spark, small_dir)

    assert "ReadSchema: struct<detection_id:bigint,ts_iso:string>" in physical_plan(
        time_features_df
    )
    assert "EqualTo(label,target)" in physical_plan(
        datasets.filter_label(spark, small_dir)
    )
