"""Compare sliced windows, exact quantiles and skew-aware joins with their plain Spark equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, last, length, lit, row_number

from echosift.operators import ordering, skew
from echosift.operators.ordering import SLICE_COLUMN, SlicedOrder
from tests.compare import assert_same, physical_plan


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(200)}"]),
            rng.choice([None, 5, rng.randrange(100)]),
            event_id,
            rng.choice([None, None, None, rng.randrange(-50, 50)]),
        )
        for event_id in range(6000)
    ]


def table(spark, events):
    return spark.createDataFrame(events, "name string, time int, id int, value int")


@pytest.mark.parametrize("partitions", [1, 8, 2000])
def test_sliced_functions_match_window_functions(spark, events, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    order = SlicedOrder.sampled(table(session, events), ["name"], ["time", "id"])
    df, value = table(spark, events), col("value")
    window = Window.partitionBy("name").orderBy("time", "id")

    sliced_df = order.scan(
        df,
        place=ordering.row_number(),
        so_far=ordering.running_sum(col("id")),
        total=ordering.group_sum(value),
        peak=ordering.running_max(value),
        known=ordering.last_non_null(value),
        previous=ordering.last_non_null(col("id"), include_row=False),
    )

    window_columns = {
        "place": row_number().over(window),
        "so_far": F.sum("id").over(window),
        "total": F.sum(value).over(Window.partitionBy("name")),
        "peak": F.max(value).over(window),
        "known": last(value, ignorenulls=True).over(window),
        "previous": lag("id").over(window),
    }
    assert_same(sliced_df.drop(SLICE_COLUMN), df.withColumns(window_columns))


def test_hot_key_with_identical_timestamps_is_spread_across_slices(spark):
    df = spark.range(60_000).withColumns(
        {"name": greatest(col("id"), lit(20_000)), "time": lit(0)}
    )

    slice_counts_df = (
        SlicedOrder.sampled(df, ["name"], ["time", "id"])
        .sliced(df)
        .groupBy("name", SLICE_COLUMN)
        .count()
    )

    assert slice_counts_df.agg(F.max("count")).first()[0] < 60_000 / 10


def test_chained_scans_with_same_order_share_one_shuffle(spark, events):
    df = table(spark, events)
    order = SlicedOrder.sampled(df, ["name"], ["time", "id"])

    result_df = order.scan(
        order.scan(df, place=ordering.row_number()),
        so_far=ordering.running_sum(col("place")),
    )

    main_branch = physical_plan(result_df).split("Scan ExistingRDD")[0]
    assert main_branch.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join(spark, events, how):
    facts_df = table(spark, events)
    lookup_df = (
        facts_df.select("name", length("name").alias("letters"))
        .distinct()
        .filter("name not like '%7'")
    )

    assert_same(
        skew.lookup_join(facts_df, lookup_df, "name", how),
        facts_df.join(lookup_df, "name", how),
    )


@pytest.mark.parametrize("wanted, kept", [(10, 5), (skew.MAX_BROADCAST_HASHES + 1, 10)])
def test_prefilter_keeps_all_matches_and_is_skipped_above_broadcast_limit(
    spark, wanted, kept
):
    filtered_df = skew.prefilter(spark.range(-5, 5), spark.range(wanted), "id")

    assert sorted(row.id for row in filtered_df.collect()) == list(range(5 - kept, 5))


def test_detects_hot_keys_including_null(spark, events):
    df = table(spark, events)

    hot_keys = {
        row.name
        for row in df.filter(skew.is_hot_key(df, ["name"]))
        .select("name")
        .distinct()
        .collect()
    }

    assert {"hot", None} <= hot_keys and len(hot_keys) < 10


@pytest.mark.parametrize("groups", [10, skew.MAX_BROADCAST_ROWS + 1])
def test_group_join_broadcasts_entire_table_only_when_small(spark, groups):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    groups_df = session.range(groups).selectExpr(
        "nullif(id, 0) AS name", "-id AS negated"
    )
    facts_df = session.range(6000).selectExpr("nullif(id % 2 * id, 0) AS name")

    joined_df = skew.group_join(facts_df, groups_df, ["name"])

    assert ("Exchange hashpartitioning" in physical_plan(joined_df)) == (
        groups > skew.MAX_BROADCAST_ROWS
    )
    assert_same(
        joined_df,
        facts_df.selectExpr(
            "name", f"-if(name >= {groups}, null, coalesce(name, 0)) AS negated"
        ),
    )
