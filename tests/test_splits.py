from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc, when

from echosift.operators import splits
from echosift.plans import splits as queries
from echosift.sources.tables import read_table
from tests.compare import assert_same, physical_plan, collect_rows


def make_labelled_df(spark, clutter, targets):
    label = when(col("detection_id") < clutter, "clutter").otherwise("target")
    return (
        spark.range(clutter + targets).toDF("detection_id").withColumn("label", label)
    )


def collect_by_id(df, column):
    return {row["detection_id"]: row[column] for row in collect_rows(df)}


def expected_split_sizes(n_rows):
    train_end = (70 * n_rows + 50) // 100
    val_end = (85 * n_rows + 50) // 100
    return Counter(train=train_end, val=val_end - train_end, test=n_rows - val_end)


@pytest.mark.parametrize(
    "clutter, targets, expected",
    [
        (70, 30, [49, 11, 10, 21, 5, 4]),
        (1, 2, [1, 0, 0, 1, 1, 0]),
        (45, 5, [32, 6, 7, 4, 0, 1]),
        (0, 0, [0] * 6),
    ],
)
def test_per_class_split_boundaries_round_half_up(spark, clutter, targets, expected):
    split_df = splits.stratified_split(make_labelled_df(spark, clutter, targets))
    sizes = Counter((row["label"], row["split"]) for row in collect_rows(split_df))

    assert [
        sizes[label, split]
        for label in ("clutter", "target")
        for split in ("train", "val", "test")
    ] == expected


def test_split_is_unbiased_and_depends_only_on_seed_and_data(spark):
    df = make_labelled_df(spark, 3500, 1500)

    baseline = collect_by_id(splits.stratified_split(df), "split")
    reordered_df = df.repartition(3).sortWithinPartitions(desc("detection_id"))
    reordered = collect_by_id(splits.stratified_split(reordered_df), "split")
    reseeded = collect_by_id(splits.stratified_split(df, seed=43), "split")

    assert baseline == reordered
    assert baseline != reseeded and Counter(baseline.values()) == Counter(
        reseeded.values()
    )
    assert (
        abs(
            np.corrcoef(
                list(baseline), [split == "train" for split in baseline.values()]
            )[0, 1]
        )
        < 0.05
    )


def test_nested_split_is_independent_of_outer_split(spark):
    outer_df = splits.stratified_split(make_labelled_df(spark, 3500, 1500))

    nested_df = splits.stratified_split(
        outer_df, splits.HOLDOUT_RATIOS, output="inner"
    ).filter("split = 'train'")

    assert nested_df.agg(avg((col("inner") == "train").cast("int"))).first()[
        0
    ] == pytest.approx(0.8, abs=0.02)


@pytest.mark.parametrize(
    "ratios",
    [(0.7, 0.2, 0.2), (1.2, -0.1, -0.1), (0.7, 0.15, 0.149998), (np.nan, 0.5, 0.5)],
)
def test_invalid_ratios_are_rejected(spark, ratios):
    with pytest.raises(ValueError, match="sum to 1"):
        splits.stratified_split(
            make_labelled_df(spark, 1, 1),
            dict(zip(splits.TRAIN_VAL_TEST_RATIOS, ratios)),
        )


def test_stratified_holdout_avoids_shuffle(spark, awkward_dir):
    holdout_df = queries.stratified_holdout(spark, awkward_dir)

    assert "Exchange hashpartitioning" not in physical_plan(holdout_df)
    sizes = Counter((row["label"], row["split"]) for row in collect_rows(holdout_df))
    for label in ("clutter", "target"):
        assert (
            sizes[label, "train"]
            == (8 * (sizes[label, "train"] + sizes[label, "test"]) + 5) // 10
        )
    assert {label for label, _ in sizes} == {"clutter", "target"}


def test_grouped_split_assigns_each_track_to_one_split(spark, awkward_dir):
    rows = collect_rows(queries.track_grouped_split(spark, awkward_dir))
    groups = {}
    for row in rows:
        groups.setdefault(
            row["detection_id"] if row["track_id"] is None else row["track_id"], []
        ).append(row)

    assert len(rows) == queries.stratified_split(spark, awkward_dir).count()
    sizes = {"clutter": Counter(), "target": Counter()}
    for members in groups.values():
        majority = (
            "target"
            if 2 * sum(row["label"] == "target" for row in members) >= len(members)
            else "clutter"
        )
        assert {(row["group_label"], row["split"]) for row in members} == {
            (majority, members[0]["split"])
        }
        sizes[majority][members[0]["split"]] += 1
    assert all(
        counts == expected_split_sizes(counts.total()) for counts in sizes.values()
    )


def test_kfold_assigns_remainder_to_first_folds(spark):
    folds = collect_by_id(
        splits.stratified_kfold(make_labelled_df(spark, 12, 3)), "fold"
    )

    assert [folds[detection_id] for detection_id in range(15)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        0,
        1,
        2,
    ]


def test_shuffle_rows_is_a_deterministic_permutation(spark, awkward_dir):
    detections_df = read_table(spark, awkward_dir, "detections")

    positions = collect_by_id(queries.shuffle_rows(spark, awkward_dir), "position")

    assert sorted(positions.values()) == list(range(detections_df.count()))
    assert positions == collect_by_id(
        splits.shuffle_rows(detections_df.repartition(5)), "position"
    )
    assert positions != collect_by_id(
        splits.shuffle_rows(detections_df, seed=1), "position"
    )
    assert abs(np.corrcoef(list(positions), list(positions.values()))[0, 1]) < 0.1


def test_sample_has_exact_size_and_preserves_row_values(spark, typical_dir):
    df = read_table(spark, typical_dir, "detections")

    sample_df = queries.sample_rows(spark, typical_dir)

    draws = collect_by_id(sample_df, "draw")
    assert sorted(draws.values()) == list(range(5000))
    assert draws == collect_by_id(splits.sample_rows(df.repartition(5)), "draw")
    assert_same(
        sample_df.drop("draw"),
        df.join(sample_df, "detection_id", "left_semi").select(sample_df.columns[1:]),
    )


@pytest.mark.parametrize("rows, size", [(0, 5), (3, 5), (5000, 7)])
def test_sample_size_is_capped_at_row_count(spark, rows, size):
    assert splits.sample_rows(make_labelled_df(spark, rows, 0), size).count() == min(
        rows, size
    )
