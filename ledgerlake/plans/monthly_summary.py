"""Monthly account summary, refreshed incrementally without rereading previously processed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, trunc

from ledgerlake.functions.bookings import drop_nulls, sum_money
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.schema import Table
from ledgerlake.warehouse.store import Transaction, Warehouse

_GROUP_KEY_TYPES = {
    "account": "string",
    "transaction_currency": "string",
    "month_start": "date",
}
_TOTAL_COLUMNS = {
    "amount_total": "amount",
    "fee_total": "fee",
    "result_total": "result",
}
_REFRESH_COUNT = "gold.account_months.refreshes"
_STALE_MONTHS = "gold.account_months.stale"
# High-water mark of the summary. If it is missing, the next refresh does a full rebuild.
_SUMMARISED_THROUGH = "gold.account_months.through"

ACCOUNT_MONTHS = Table(
    "gold.account_months",
    _GROUP_KEY_TYPES
    | {"row_count": "bigint"}
    | dict.fromkeys(_TOTAL_COLUMNS, "decimal(20,2)")
    | {"instrument_count": "bigint", "first_refresh": "int", "last_refresh": "int"},
)

# Distinct counts are not additive, so the underlying ISINs are stored as rows.
ACCOUNT_MONTH_ISINS = Table(
    "gold.account_month_isins", _GROUP_KEY_TYPES | {"isin": "string"}
)


def _add_new_isins(txn: Transaction, df: DataFrame, months: list[str]) -> DataFrame:
    """Append and return the ISINs not yet recorded for their account, currency and month."""
    columns = ACCOUNT_MONTH_ISINS.columns
    existing_df = txn.read(ACCOUNT_MONTH_ISINS).filter(col("month_start").isin(months))
    new_df = null_safe_join(
        drop_nulls(df, "isin").select(*columns).distinct(),
        existing_df,
        columns,
        "left_anti",
    )
    existing_parts = txn.parts(ACCOUNT_MONTH_ISINS)
    txn.append(ACCOUNT_MONTH_ISINS, new_df.sortWithinPartitions("month_start"))
    return txn.read_parts(
        ACCOUNT_MONTH_ISINS, txn.parts(ACCOUNT_MONTH_ISINS).keys() - existing_parts
    )


def _merge_monthly_totals(
    txn: Transaction, df: DataFrame, months: list[str], refresh_no: int
) -> None:
    bookings_df = df.select(
        *_GROUP_KEY_TYPES,
        lit(1).alias("row_count"),
        *(
            col(source_col).alias(total_col)
            for total_col, source_col in _TOTAL_COLUMNS.items()
        ),
        lit(0).alias("instrument_count"),
        lit(refresh_no).alias("first_refresh"),
        lit(refresh_no).alias("last_refresh"),
    )
    instruments_df = _add_new_isins(txn, df, months).select(
        *_GROUP_KEY_TYPES, lit(1).alias("instrument_count")
    )
    totals_df = (
        txn.read_parts(ACCOUNT_MONTHS, months)
        .unionByName(bookings_df)
        .unionByName(instruments_df, allowMissingColumns=True)
        .groupBy(*_GROUP_KEY_TYPES)
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("row_count", "instrument_count")
            ),
            *(sum_money(total_col).alias(total_col) for total_col in _TOTAL_COLUMNS),
            F.min("first_refresh").alias("first_refresh"),
            F.max("last_refresh").alias("last_refresh"),
        )
    )
    txn.replace_partitions(ACCOUNT_MONTHS, totals_df, col("month_start").cast("string"))


def _distinct_months() -> Column:
    return collect_set(trunc("transaction_date", "MM")).cast("array<string>")


def mark_months_stale(txn: Transaction, deleted_df: DataFrame) -> None:
    """Mark the months of the deleted staging rows as stale so that the next refresh rebuilds them."""
    if txn.mark(_SUMMARISED_THROUGH):
        txn.set_mark(
            _STALE_MONTHS,
            sorted(
                {
                    *txn.mark(_STALE_MONTHS, []),
                    *deleted_df.agg(_distinct_months()).first()[0],
                }
            ),
        )


def _drop_months(txn: Transaction, months: list[str]) -> None:
    is_stale = col("month_start").isin(months)
    txn.drop_parts(ACCOUNT_MONTHS, months)
    txn.rewrite(
        ACCOUNT_MONTH_ISINS,
        lambda df: df.filter(is_stale),
        lambda df: df.filter(~is_stale),
    )
    txn.set_mark(_STALE_MONTHS, [])


def refresh_account_months(
    warehouse: Warehouse, staging_df: DataFrame, arrival: str = "stg_transaction_id"
) -> None:
    """Merge rows staged since the last refresh into the summary, rewriting only the affected month partitions.

    ``arrival`` is the watermark column and must be strictly greater for rows staged later. ``loaded_at`` only
    qualifies when history is replayed in ``loaded_at`` order.
    """
    with warehouse.transaction() as txn:
        df = drop_nulls(staging_df, "transaction_date").withColumn(
            "month_start", trunc("transaction_date", "MM")
        )
        watermark = (txn.mark(_SUMMARISED_THROUGH) or {}).get(arrival)
        watermark_lit = lit(watermark).cast(staging_df.schema[arrival].dataType)
        if stale_months := txn.mark(_STALE_MONTHS, []):
            _drop_months(txn, stale_months)
        if watermark:
            df = df.filter(
                (col(arrival) > watermark_lit) | col("month_start").isin(stale_months)
            )
        else:
            txn.clear(ACCOUNT_MONTHS)
            txn.clear(ACCOUNT_MONTH_ISINS)
        months, new_watermark = df.agg(
            _distinct_months(), greatest(F.max(arrival), watermark_lit).cast("string")
        ).first()
        if months:
            txn.set_mark(_REFRESH_COUNT, txn.mark(_REFRESH_COUNT, 0) + 1)
            txn.set_mark(_SUMMARISED_THROUGH, {arrival: new_watermark})
            _merge_monthly_totals(txn, df, months, txn.mark(_REFRESH_COUNT))


def get_refresh_count(warehouse: Warehouse) -> int:
    """Return the number of refreshes that found new rows. ``first_refresh`` and ``last_refresh`` use this counter."""
    return warehouse.latest().mark(_REFRESH_COUNT, 0)
