"""Tests for the generic operators on skewed data."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rand, spark_partition_id, when

from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.medians import median_summary
from ledgerlake.operators.numbering import with_row_number, with_running_total
from ledgerlake.operators.ordered import (
    HOT_ROWS_SETTING,
    SEGMENT,
    OrderedGroups,
    running_max,
    running_sum,
)
from ledgerlake.operators.recurrence import with_previous_value
from ledgerlake.scratch import materialize
from ledgerlake.session import settings
from tests.support import assert_same_rows, make_df, collect_rows

TYPES = {"key": "string", "step": "bigint", "value": "bigint"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def skewed() -> list[dict]:
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 8 + list("abcdefgh")
    return [
        {
            "key": rng.choice(keys),
            "step": step,
            "value": rng.choice([None, *range(-40, 60)]),
        }
        for step in range(3000)
    ]


@pytest.fixture(params=["split", "whole"])
def is_split(request, spark):
    with settings(
        spark, {HOT_ROWS_SETTING: "10" if request.param == "split" else "1000000"}
    ):
        yield request.param == "split"


def test_running_aggregates(spark, skewed, is_split):
    totals, max_values, expected = {}, {}, []
    for row in skewed:
        key = row["key"]
        value = row["value"]
        previous_max = max_values.get(row["key"])
        if value is not None:
            totals[key], max_values[key] = totals.get(key, 0) + value, max(
                max_values.get(key, value), value
            )
        expected.append(row | {"total": totals.get(key), "before": previous_max})
    groups = OrderedGroups.of(make_df(spark, TYPES, skewed), ["key"], ["step"])
    assert groups.is_split == is_split
    assert_same_rows(
        groups.accumulate(
            total=running_sum(col("value")), before=running_max(col("value")).before()
        ).rows,
        expected,
    )


def test_no_segment_is_larger_than_an_average_partition(spark, skewed):
    with settings(spark, {HOT_ROWS_SETTING: "10"}):
        groups = OrderedGroups.of(make_df(spark, TYPES, skewed), ["key"], ["step"])
    assert (
        groups.segmented.groupBy("key", SEGMENT).count().agg(F.max("count")).first()[0]
        <= len(skewed) / 8
    )


def test_recurrence_carries_state_across_batches_and_segments(spark, skewed, is_split):
    state, expected = defaultdict(float), []
    for row in skewed:
        expected.append({"step": row["step"], "x": state[row["key"]]})
        state[row["key"]] = (row["step"] % 400 > 0) * 0.99 * state[row["key"]] + (
            row["value"] or 0
        )
    steps_df = make_df(spark, TYPES, skewed).withColumns(
        {
            "factor": when(col("step") % 400 > 0, 0.99).otherwise(0.0),
            "term": coalesce("value", lit(0)).cast("double"),
        }
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        result = with_previous_value(
            OrderedGroups.of(steps_df, ["key"], ["step"]), "factor", "term", "x"
        )
        assert_same_rows(result.select("step", "x"), expected)


def test_medians(spark, skewed, is_split):
    values_by_key = defaultdict(list)
    for row in skewed:
        values_by_key[row["key"]] += [] if row["value"] is None else [row["value"]]
    expected = [
        {
            "key": key,
            "count": len(group),
            "low": min(group),
            "high": max(group),
            "median": float(statistics.median(group)),
        }
        for key, group in values_by_key.items()
    ]
    assert_same_rows(
        median_summary(make_df(spark, TYPES, skewed), ["key"], "value"), expected
    )


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    df = spark.range(1000, numPartitions=5).select(
        (col("id") * 7 % 1000).alias("place")
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_running_total(
            with_row_number(df, ["place"], "number", after=10),
            ["place"],
            "place",
            "total",
            after=3,
        )
    assert_same_rows(
        numbered_df,
        [
            {
                "place": place,
                "number": place + 11,
                "total": 3 + place * (place + 1) // 2,
            }
            for place in range(1000)
        ],
    )


@pytest.fixture
def half_without_key(spark):
    key = when(col("id") % 2 == 0, col("id"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), rand(1).alias("noise")
    )


@pytest.fixture
def counts(spark):
    return spark.range(20_000).groupBy((col("id") % 9000).alias("key")).count()


def test_join_to_large_aggregate_splits_skewed_partition(
    spark, half_without_key, counts
):
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = null_safe_join(half_without_key, counts, ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_writes_force_skew_optimization_for_chained_joins(
    spark, warehouse, half_without_key, counts
):
    joined_df = null_safe_join(
        null_safe_join(half_without_key, counts, ["key"]),
        counts.toDF("key", "again"),
        ["key"],
    )
    partition_ids_df = joined_df.withColumn("task", spark_partition_id())
    with settings(
        spark, SKEW_JOIN_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    ):
        for written_df in (
            materialize(partition_ids_df),
            warehouse.store("ops.placed", partition_ids_df),
        ):
            assert (
                written_df.filter("key IS NULL").select("task").distinct().count() > 1
            )
        assert (
            len({row.task for row in partition_ids_df.collect() if row.key is None})
            == 1
        )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000 + leaf, 2000) for leaf in range(200)),
        (7, 7),
    ]
    components_df = connected_components(
        make_df(spark, {"a": "int", "b": "int"}, [{"a": a, "b": b} for a, b in edges])
    )
    expected = dict.fromkeys(range(101, 400), 100) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )
    assert sorted(
        (row["node"], row["root"]) for row in collect_rows(components_df)
    ) == sorted(expected.items())
