"""End-to-end pipeline run, from the landing folder to the gold views."""

import logging
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql.functions import lit

from ledgerlake.gold.reports import register_gold_views
from ledgerlake.plans.bronze import (
    MissingColumnsError,
    load_bronze,
    local_timestamp_literal,
)
from ledgerlake.plans.calendar import extend_dim_date
from ledgerlake.plans.silver import load_silver_if_due
from ledgerlake.schema import BRONZE, DIM_DATE, REJECTS, RUN_LOG, SILVER_TABLES
from ledgerlake.sources.exports import ScanSummary
from ledgerlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass
class RunRecord:
    """Metrics and outcome of a pipeline run. ``status`` is 'loaded', 'skipped' or 'failed'."""

    started_at: datetime = field(default_factory=datetime.now)
    new_files: int = 0
    unreadable_files: int = 0
    rows_loaded: int = 0
    silver_ran: bool = False
    status: str = "failed"
    error: str | None = None

    def count_files(self, scan_summary: ScanSummary) -> None:
        self.new_files, self.unreadable_files = (
            scan_summary.files,
            scan_summary.unreadable_files,
        )


def create_warehouse(warehouse: Warehouse) -> None:
    """Create the typed silver tables, catalog namespaces and gold views. Existing data is preserved."""
    with warehouse.transaction() as txn:
        for table in (*SILVER_TABLES, REJECTS, DIM_DATE):
            txn.create(table)
    register_gold_views(warehouse)


def _log_run(warehouse: Warehouse, record: RunRecord) -> None:
    with warehouse.transaction() as txn:
        totals = {
            "run_no": txn.row_count(RUN_LOG) + 1,
            "bronze_rows": txn.row_count(BRONZE),
        }
        columns = {
            name: lit(value) for name, value in (asdict(record) | totals).items()
        }
        columns |= {
            "started_at": local_timestamp_literal(record.started_at),
            "finished_at": local_timestamp_literal(datetime.now()),
        }
        txn.append(
            RUN_LOG, warehouse.spark.range(1, numPartitions=1).withColumns(columns)
        )


def load_new_exports(warehouse: Warehouse, landing_dir: str) -> RunRecord:
    """Load bronze, then silver if it is due, and append the outcome to the run log, even on failure."""
    record = RunRecord()
    try:
        scan_summary = load_bronze(warehouse, landing_dir)
        record.count_files(scan_summary)
        record.rows_loaded = scan_summary.records
        record.silver_ran = load_silver_if_due(warehouse)
        record.status = "loaded" if record.rows_loaded else "skipped"
    except Exception as error:
        if isinstance(error, MissingColumnsError):
            record.count_files(error.summary)
        record.error = f"{type(error).__name__}: {error}"
        log.error("The run failed: %s", record.error)
        raise
    finally:
        _log_run(warehouse, record)
    log.info(
        "The run ended as '%s' with %d new rows", record.status, record.rows_loaded
    )
    return record


def run(warehouse: Warehouse, landing_dir: str) -> RunRecord:
    """Main entry point: create missing tables, register the gold views, and load new exports."""
    create_warehouse(warehouse)
    record = load_new_exports(warehouse, landing_dir)
    if record.silver_ran:
        extend_dim_date(warehouse)
    return record
