"""Merge-on-read tables: a stream upserts by appending changed rows, and readers take the latest revision per key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlake.operators.joins import null_safe_join
from ledgerlake.schema import Table
from ledgerlake.warehouse.catalog import Catalog
from ledgerlake.warehouse.store import Transaction, Version


@dataclass(frozen=True)
class MergeOnReadTable:
    name: str
    types: dict[str, str]
    keys: tuple[str, ...]

    @property
    def revisions(self) -> Table:
        """The underlying table, which stores every revision of every row."""
        return Table(
            f"{self.name}_revisions",
            self.types | {"revision": "bigint"},
            ids=("revision",),
        )

    @property
    def _age(self) -> str:
        return f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY revision DESC) AS age"

    def revise(self, txn: Transaction, df: DataFrame) -> None:
        """Upsert ``df`` by appending it as a new revision, without rewriting existing rows."""
        revision = txn.highest(self.revisions, "revision") + 1
        txn.append(self.revisions, df.withColumn("revision", lit(revision)))

    def current(self, version: Version, of: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``of``."""
        df = version.read(self.revisions)
        if of is not None:
            df = null_safe_join(
                df, of.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        return df.selectExpr("*", self._age).filter("age = 1").select(*self.types)

    def drop_superseded(self, txn: Transaction) -> None:
        if len(txn.parts(self.revisions)) > 1:
            latest_df = self.current(txn)
            txn.clear(self.revisions)
            self.revise(txn, latest_df)

    def create_view(self, catalog: Catalog) -> None:
        ranked_sql = f"SELECT *, {self._age} FROM {catalog.name(self.revisions.name)}"
        catalog.create_view(
            self.name,
            f"SELECT {', '.join(self.types)} FROM ({ranked_sql}) WHERE age = 1",
        )
