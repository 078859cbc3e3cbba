"""Point-in-time snapshot of the source tables, used as the input to every query."""

from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.names import ATTRIBUTES
from ledgerlake.schema import (
    BRONZE,
    DIM_INSTRUMENT,
    EXPORT_ARCHIVE,
    LABELS,
    MARKET_PRICES,
    RULES,
    STAGING,
    Table,
)
from ledgerlake.scratch import shared_folder
from ledgerlake.warehouse.store import Warehouse

# Maps each table to its file name in a folder of plain Parquet tables.
FILE_NAMES = {
    EXPORT_ARCHIVE.name: "export_files",
    BRONZE.name: "bronze_transactions",
    STAGING.name: "stg_transactions",
    DIM_INSTRUMENT.name: "dim_instrument",
    RULES.name: "instrument_rules",
    LABELS.name: "instrument_labels",
    MARKET_PRICES.name: "market_prices",
}

DASHBOARD_SETTING = "spark.ledgerlake.dashboardDir"


class Snapshot:
    """Reads the latest version of the warehouse at ``folder``, or a plain folder of ``<name>.parquet`` tables.

    Tables are read with their declared schemas, so opening one does not trigger a Spark job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, folder)
        self._version = self._warehouse.latest()
        self.is_warehouse = self._version.number > 0

    @cached_property
    def results(self) -> Warehouse:
        """The warehouse for output tables and models: the source warehouse if there is one, otherwise a scratch one."""
        return self._warehouse if self.is_warehouse else Warehouse.scratch(self.spark)

    @property
    def dashboard_folder(self) -> str:
        """The configured extract folder, falling back to a warehouse subfolder, then a per-snapshot shared folder."""
        root = self._warehouse.root
        if configured_folder := self.spark.conf.get(DASHBOARD_SETTING, None):
            return configured_folder
        if self.is_warehouse:
            return f"{root}/dashboard"
        return shared_folder(
            self.spark, f"dashboard-{sha256(root.encode()).hexdigest()[:12]}"
        )

    def paths(self, table: Table) -> list[str]:
        if self.is_warehouse:
            return list(self._version.parts(table).values())
        return [f"{self._warehouse.root}/{FILE_NAMES[table.name]}.parquet"]

    def read(self, table: Table) -> DataFrame:
        if self.is_warehouse:
            return self._version.read(table)
        return self.spark.read.schema(table.ddl).parquet(*self.paths(table))

    @property
    def export_files(self) -> DataFrame:
        return self.read(EXPORT_ARCHIVE)

    @property
    def bronze(self) -> DataFrame:
        return self.read(BRONZE)

    @property
    def staging(self) -> DataFrame:
        return self.read(STAGING)

    @property
    def instruments(self) -> DataFrame:
        """The instrument dimension, excluding attributes derived from the instrument name."""
        return self.read(DIM_INSTRUMENT).drop(*ATTRIBUTES)

    @property
    def rules(self) -> DataFrame:
        return self.read(RULES)

    @property
    def labels(self) -> DataFrame:
        return self.read(LABELS)
