"""Tests that skew handling splits hot keys without changing window or join results."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formguide.operators.asof import asof_join
from formguide.operators.ordered import apply_lookback_window, with_running_total
from formguide.operators.skew import find_hot_keys, build_key_filter, lookup_join
from formguide.settings import MAX_BROADCAST_BYTES
from tests.support import assert_same_rows, get_physical_plan, session_settings


@pytest.fixture
def skewed(spark):
    """Return a 3,000-row DataFrame in which one key accounts for a third of the rows."""
    key_expr = "if(id % 3 = 0, 'hot', string(id % 100)) AS key"
    return spark.range(3000, numPartitions=4).selectExpr(
        "id", key_expr, "id % 7 AS amount"
    )


def test_only_keys_that_cause_partition_skew_are_hot(spark, skewed):
    assert find_hot_keys(skewed, "key") == []
    large_df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    assert find_hot_keys(large_df, "key") == [-1]
    assert find_hot_keys(large_df.where("key = -1"), "key") == [-1]
    assert find_hot_keys(large_df.where("key < -1"), "key") == []


@pytest.mark.usefixtures("as_if_large")
def test_uniformly_distributed_keys_are_not_hot(spark):
    assert find_hot_keys(spark.range(3000).selectExpr("id % 17 AS key"), "key") == []


@pytest.mark.parametrize("depth", [1, 5, 300])
def test_lookback_window_spans_slice_boundaries(skewed, depth):
    def with_rolling_sum(df, window):
        return df.withColumn(
            "recent", F.sum("amount").over(window.rowsBetween(-depth, -1))
        )

    actual_df = apply_lookback_window(
        skewed, "key", ["id"], with_rolling_sum, depth, hot=["hot", "7"]
    )
    expected_df = with_rolling_sum(skewed, Window.partitionBy("key").orderBy("id"))
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_across_window_partitions(skewed):
    def with_window_size(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn("size", F.count("*").over(unbounded_window))

    sizes_df = apply_lookback_window(skewed, "key", ["id"], with_window_size, depth=1)
    assert sizes_df.agg(F.max("size")).first()[0] < 250


@pytest.mark.usefixtures("as_if_large")
def test_running_total_spans_slice_boundaries(skewed):
    actual_df = with_running_total(skewed, "key", ["id"], F.col("amount"), "total")
    running_total = F.sum("amount").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        actual_df.toArrow(), skewed.withColumn("total", running_total).toArrow()
    )


def test_lookup_join_broadcasts_small_table(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_salts_hot_keys_for_large_table(spark, skewed):
    df = skewed.withColumn("key", F.nullif("key", F.lit("5")))
    lookup_df = df.where("key != '7'").groupBy("key").count()
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert_same_rows(
            joined_df.toArrow(), df.join(lookup_df, "key", "left").toArrow()
        )
        assignments = joined_df.select(
            "key", "count", F.spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in assignments if row.key == "hot"}) >= 4


def test_key_filter_avoids_shuffle_for_small_key_set(spark, skewed):
    filtered_df = build_key_filter(spark.range(5))(skewed)
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df.toArrow(), skewed.where("id < 5").toArrow())


@pytest.mark.usefixtures("as_if_large")
def test_key_filter_does_not_broadcast_large_key_set(spark, skewed):
    filtered_df = build_key_filter(spark.range(2, 7, 2))(skewed)
    assert "Join" not in get_physical_plan(filtered_df)
    assert_same_rows(
        filtered_df.toArrow(), skewed.where("id BETWEEN 2 AND 6").toArrow()
    )


def test_key_filter_still_prunes_rows_above_broadcast_limit(spark, skewed):
    with session_settings(spark, {MAX_BROADCAST_BYTES: "3000"}):
        retained_ids = {
            row.id
            for row in build_key_filter(spark.range(0, 3000, 10))(skewed).collect()
        }
    assert retained_ids >= set(range(0, 3000, 10)) and len(retained_ids) < 400


@pytest.mark.parametrize("large", [False, True])
def test_asof_join_on_timestamps_matches_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)

    def random_key_time() -> tuple[str, datetime]:
        return rng.choice("aaabcd"), datetime(2025, 1, 1) + timedelta(
            hours=rng.randrange(200)
        )

    events = [(*random_key_time(), event_id) for event_id in range(400)]
    dense = {random_key_time(): rng.choice([None, rng.random()]) for _ in range(300)}
    sparse = {random_key_time(): rng.random() for _ in range(4)}

    def create_history_df(history: dict, value_col: str):
        rows = [(*key_time, value) for key_time, value in history.items()] + [
            ("a", None, 9.0)
        ]
        return spark.createDataFrame(
            rows, f"key string, valid_from timestamp_ntz, {value_col} double"
        )

    def get_value_asof(history: dict, key: str, time: datetime):
        candidates = [
            key_time
            for key_time in history
            if key_time[0] == key and key_time[1] <= time
        ]
        return history[max(candidates)] if candidates else None

    joined_df = asof_join(
        spark.createDataFrame(events, "key string, time timestamp_ntz, number int"),
        [create_history_df(dense, "dense"), create_history_df(sparse, "sparse")],
        "key",
        "time",
        ["number"],
    )
    assert [
        (row.dense, row.sparse) for row in joined_df.orderBy("number").collect()
    ] == [
        (get_value_asof(dense, key, time), get_value_asof(sparse, key, time))
        for key, time, _ in events
    ]
