"""Summary tables maintained by streaming aggregations. There is no watermark, so late bookings are never dropped.

Each batch writes only the groups that it changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, weekday

from ledgerlake.functions.bookings import drop_nulls, sum_money, filter_trades
from ledgerlake.silver.dimensions import TRACKED_COLUMNS, latest_observation
from ledgerlake.streaming.runner import StreamJob
from ledgerlake.warehouse.revisions import MergeOnReadTable

INSTRUMENT_SPANS = MergeOnReadTable(
    "silver.instrument_spans",
    {
        "isin": "string",
        "instrument_name": "string",
        "instrument_currency": "string",
        "first_date": "date",
        "last_date": "date",
        "row_count": "bigint",
    },
    keys=("isin",),
)

_WEEKLY_KEY_TYPES = {
    "account": "string",
    "transaction_currency": "string",
    "week_start": "date",
}

WEEKLY_TOTALS = MergeOnReadTable(
    "gold.weekly_results",
    _WEEKLY_KEY_TYPES
    | {"trade_count": "bigint", "win_count": "bigint"}
    | dict.fromkeys(("turnover", "result_total", "fee_total"), "decimal(20,2)")
    | {"last_loaded_at": "timestamp_ntz"},
    keys=tuple(_WEEKLY_KEY_TYPES),
)


def _aggregate_instrument_spans(staging: DataFrame) -> DataFrame:
    return (
        drop_nulls(staging, "isin")
        .groupBy("isin")
        .agg(
            *(
                latest_observation(column)["value"].alias(column)
                for column in TRACKED_COLUMNS
            ),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            count("*").alias("row_count"),
        )
    )


def _aggregate_weekly_totals(staging: DataFrame) -> DataFrame:
    week_start = date_sub("transaction_date", weekday("transaction_date"))
    return (
        filter_trades(staging, "transaction_date")
        .groupBy("account", "transaction_currency", week_start.alias("week_start"))
        .agg(
            count("*").alias("trade_count"),
            count_if(col("result") > 0).alias("win_count"),
            sum_money(F.abs("amount")).alias("turnover"),
            sum_money("result").alias("result_total"),
            sum_money("fee").alias("fee_total"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


# Upserts each instrument's latest name, currency and date range. A late-arriving booking never overwrites a newer name.
INSTRUMENT_UPSERT_JOB = StreamJob(
    "instrument_upsert", _aggregate_instrument_spans, INSTRUMENT_SPANS.revise
)

# Upserts P&L, turnover and fees per account and week. A late-arriving trade updates the week it belongs to.
WEEKLY_RESULTS_JOB = StreamJob(
    "weekly_results", _aggregate_weekly_totals, WEEKLY_TOTALS.revise
)
