"""Publish plain Parquet tables for dashboard tools at fixed paths, ``<folder>/<table>``.

Each version is fully written to a staging path and then renamed into place, so a failed write leaves the previous
version intact. Replaced versions are archived under ``<folder>/_editions``; nothing is deleted.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.gold.reports import evaluate_gold_view
from ledgerlake.schema import DIM_DATE, DIM_INSTRUMENT, FACT_CASH, FACT_TRADES, STAGING
from ledgerlake.silver.dimensions import build_calendar
from ledgerlake.sources.folders import FileSystemClient
from ledgerlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

CORE_VIEWS = (
    "result_by_direction_issuer_month",
    "result_by_instrument",
    "fees_by_month",
    "cash_flow_by_account_month",
    "trade_stats",
)
_MARKER_FILE = "_EDITION"


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str
) -> None:
    """Publish each table to ``<folder>/<name>``. Raise if a target path exists without a version marker file."""
    fs = FileSystemClient(spark)
    version_id = f"{datetime.now():%Y%m%d-%H%M%S-%f}"
    for name in tables:
        if fs.exists(f"{folder}/{name}") and not fs.exists(
            f"{folder}/{name}/{_MARKER_FILE}"
        ):
            raise FileExistsError(f"{folder}/{name} is not a dashboard table")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/_editions/{version_id}/{name}")
        fs.publish_text(
            f"{folder}/_editions/{version_id}/{name}/{_MARKER_FILE}", version_id
        )
    for name in tables:
        if fs.exists(f"{folder}/{name}"):
            archive_dir = (
                f"{folder}/_editions/{fs.read_text(f'{folder}/{name}/{_MARKER_FILE}')}"
            )
            fs.create(archive_dir)
            fs.move(f"{folder}/{name}", f"{archive_dir}/{name}")
        fs.move(f"{folder}/_editions/{version_id}/{name}", f"{folder}/{name}")
    log.info("Published %s in %s", ", ".join(tables), folder)


def publish_dashboard(warehouse: Warehouse, folder: str) -> list[str]:
    """Publish the facts, both dimensions and the core gold views from one warehouse version, and return their names."""
    version = warehouse.latest()
    tables = {
        table.short_name: version.read(table)
        for table in (DIM_INSTRUMENT, FACT_TRADES, FACT_CASH)
    }
    tables[DIM_DATE.short_name] = build_calendar(version.read(STAGING))
    tables |= {f"gold_{view}": evaluate_gold_view(view, tables) for view in CORE_VIEWS}
    publish_tables(warehouse.spark, tables, folder)
    return list(tables)
