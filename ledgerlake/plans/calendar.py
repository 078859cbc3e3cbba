"""Date dimension maintenance. The dimension changes about once a year, so it is not part of the regular silver load."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from ledgerlake.functions.bookings import drop_nulls
from ledgerlake.schema import DIM_DATE, STAGING
from ledgerlake.silver.dimensions import build_calendar
from ledgerlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_COVERED_THROUGH = "silver.calendar_through_staging_id"


def load_dim_date(warehouse: Warehouse, bookings: DataFrame | None = None) -> None:
    """Rebuild the date dimension for the years spanned by ``bookings``, which defaults to the staging table."""
    with warehouse.transaction() as txn:
        txn.replace(
            DIM_DATE,
            build_calendar(txn.read(STAGING) if bookings is None else bookings),
        )


def extend_dim_date(warehouse: Warehouse) -> int:
    """Append missing dates to the date dimension, and return the number of bookings it did not cover.

    Only rows staged since the last check are read, and only their daily counts are collected to the driver.
    """
    with warehouse.transaction() as txn:
        staged = txn.read_above(
            STAGING, "stg_transaction_id", txn.mark(_COVERED_THROUGH)
        )
        booking_dates = drop_nulls(staged, "transaction_date").select(
            "transaction_date", lit(False).alias("is_stored")
        )
        dim_dates = txn.read(DIM_DATE).select("calendar_date", lit(True))
        daily_counts = (
            booking_dates.union(dim_dates)
            .groupBy("transaction_date")
            .agg(bool_or("is_stored"), F.count("*"))
            .collect()
        )
        unmatched_count = sum(
            count for _, is_stored, count in daily_counts if not is_stored
        )
        if unmatched_count:
            log.warning(
                "%s does not cover %d dated bookings and is being extended",
                DIM_DATE.name,
                unmatched_count,
            )
        if daily_counts:
            start = min(daily_counts)[0].replace(month=1, day=1)
            end = max(daily_counts)[0].replace(month=12, day=31)
            if sum(is_stored for _, is_stored, _ in daily_counts) <= (end - start).days:
                date_bounds = warehouse.spark.sql(
                    "VALUES (?), (?) AS ends(transaction_date)", args=[start, end]
                )
                txn.append(
                    DIM_DATE,
                    build_calendar(date_bounds).join(
                        dim_dates, "calendar_date", "left_anti"
                    ),
                )
        txn.set_mark(_COVERED_THROUGH, txn.highest(STAGING, "stg_transaction_id"))
    return unmatched_count
