"""Tests that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit, when

from ledgerlake.gold import queries, sketches
from ledgerlake.schema import BUY, SELL
from tests.support import read_rows, collect_rows


def read_dated_trades(snapshot_dir: str) -> list[dict]:
    return [
        row
        for row in read_rows(snapshot_dir, "stg_transactions")
        if row["transaction_type"] in (BUY, SELL) and row["transaction_date"]
    ]


def test_active_counts(spark, snapshot):
    periods = defaultdict(list)
    for row in read_dated_trades(snapshot):
        for name in (
            f"{row['transaction_date']:%Y-%m}",
            f"{row['transaction_date']:%Y}",
            "All",
        ):
            periods[name].append((row["account"], row["isin"]))
    result = collect_rows(queries.approx_active_counts(spark, snapshot))
    assert {row["period_name"]: row["trade_count"] for row in result} == {
        name: len(pairs) for name, pairs in periods.items()
    }
    for row in result:
        accounts, isins = zip(*periods[row["period_name"]])
        distinct_values = {
            "account": set(accounts) - {None},
            "instrument": set(isins) - {None},
            "position": {pair for pair in zip(accounts, isins) if None not in pair},
        }
        for name, values in distinct_values.items():
            assert abs(row[f"{name}_estimate"] - len(values)) <= max(
                2, 0.05 * len(values)
            )


def test_trade_size_quantiles(spark, snapshot):
    sizes = defaultdict(list)
    for row in read_dated_trades(snapshot):
        if row["amount"] is not None:
            sizes[
                row["transaction_date"].year, row["transaction_currency"] or "Unknown"
            ].append(abs(row["amount"]))
    result = collect_rows(queries.approx_trade_size_quantiles(spark, snapshot))
    assert len(result) == len(sketches.PERCENTILES) * len(sizes)
    for row in result:
        group = sorted(sizes[row["trade_year"], row["currency"]])
        min_rank = bisect_left(group, row["size_estimate"]) + 1
        max_rank = bisect_right(group, row["size_estimate"])
        target_rank = len(group) * row["percentile_no"] / 100
        tolerance = len(group) / 1000 + 1
        assert row["trade_count"] == len(group)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def assert_frequent_items(result: list[dict], exact_counts: Counter) -> None:
    yearly_totals = Counter()
    for (year, _), count in exact_counts.items():
        yearly_totals[year] += count
    assert {
        key
        for key, count in exact_counts.items()
        if count * 200 >= yearly_totals[key[0]]
    } <= {(row["trade_year"], row["isin"]) for row in result}
    for row in result:
        count, total = (
            exact_counts[row["trade_year"], row["isin"]],
            yearly_totals[row["trade_year"]],
        )
        assert row["year_trades"] == total
        assert count * 400 >= total >= abs(row["count_estimate"] - count) * 400


def test_frequent_instruments(spark, snapshot):
    exact_counts = Counter(
        (row["transaction_date"].year, row["isin"])
        for row in read_dated_trades(snapshot)
        if row["isin"] is not None
    )
    assert_frequent_items(
        collect_rows(queries.approx_frequent_instruments(spark, snapshot)), exact_counts
    )


def test_frequent_instruments_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    isin = (
        when(row_id < 10_000, row_id % 10)
        .when(row_id < 14_990, 10 + row_id % 10)
        .otherwise(row_id)
        .cast("string")
    )
    trades_df = spark.range(200_000, numPartitions=3).select(
        isin.alias("isin"),
        lit(BUY).alias("transaction_type"),
        lit("2024-05-01").cast("date").alias("transaction_date"),
    )
    assert_frequent_items(
        collect_rows(sketches.find_frequent_instruments(trades_df)),
        Counter((2024, row["isin"]) for row in collect_rows(trades_df)),
    )
