"""Write-audit-publish for Parquet tables, with atomic multi-table commits.

Every write goes to a new folder, and a versioned JSON manifest lists the folders that make up each table. A load is
committed by a single rename of its manifest. Uncommitted data is invisible to readers, and the output of a failed
load is never referenced. Committed files are never overwritten or deleted, so concurrent readers are unaffected.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from ledgerlake.schema import Table
from ledgerlake.scratch import new_folder, attach_observation, temporary_tables
from ledgerlake.session import SKEW_JOIN_SETTINGS, settings
from ledgerlake.sources.folders import FileSystemClient
from ledgerlake.warehouse.catalog import Catalog

log = logging.getLogger(__name__)

_CATALOG_PREFIX_KEY = "catalog.prefix"

DataFrameTransform = Callable[[DataFrame], DataFrame]


class ConcurrentLoadError(RuntimeError):
    """A concurrent load modified the same table first. Nothing was committed, so the load is safe to retry."""


def infer_table(name: str, df: DataFrame) -> Table:
    """Build a table definition from the schema of ``df``."""
    return Table(name, dict(df.dtypes))


def _build_manifest_aggregates(table: Table) -> dict[str, Column]:
    """Build the per-folder manifest statistics, which let loads count rows and assign ids without a table scan."""
    return {"rows": count("*")} | {column: F.max(column) for column in table.ids}


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark interprets paths as glob patterns."""
    return re.sub(r"[][{}*?,\\]", r"\\\g<0>", path)


def _build_file_glob(path: str, files: Collection[str]) -> str:
    """Build a glob that matches only ``files`` within the folder or glob ``path``."""
    folder = re.sub(r"/(year=\*|\{.*\})$", "", path)
    relative_paths = sorted(
        file.partition(f"{urlsplit(folder).path}/")[2] for file in files
    )
    return folder + "/{" + ",".join(map(_escape_glob, relative_paths)) + "}"


class Version:
    """A snapshot of all tables in one manifest, along with the jobs' progress markers."""

    def __init__(self, spark: SparkSession, number: int, manifest: dict):
        self.spark = spark
        self.number = number
        self._tables = dict(manifest.get("tables", {}))
        self._marks = dict(manifest.get("marks", {}))

    @property
    def tables(self) -> list[Table]:
        return [
            Table(name, entry["types"], tuple(entry["ids"]), entry.get("dated_by"))
            for name, entry in self._tables.items()
        ]

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def parts(self, table: Table) -> dict[str, str]:
        """Return the table's folder paths, indexed by the part key used to replace them."""
        return {key: part["path"] for key, part in self._parts(table).items()}

    def row_count(self, table: Table) -> int:
        counts = [part.get("rows") for part in self._parts(table).values()]
        return self.read(table).count() if None in counts else sum(counts)

    def highest(self, table: Table, id_column: str) -> int:
        """Return the high-water mark of one of the table's ``ids``, or 0. Deleting rows does not free their ids."""
        return self._highest(table).get(id_column, 0)

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it was never created. Any other failure raises."""
        return self.read_parts(table, self._parts(table))

    def read_above(
        self, table: Table, id_column: str, watermark: int | None
    ) -> DataFrame:
        """Read rows with an id above ``watermark``, or all if it is None. Older folders are pruned before listing."""
        if watermark is None:
            return self.read(table)
        newer_keys = [
            key
            for key, part in self._parts(table).items()
            if part[id_column] > watermark
        ]
        return self.read_parts(table, newer_keys).filter(col(id_column) > watermark)

    def read_parts(self, table: Table, part_keys: Collection[str]) -> DataFrame:
        """Read the given parts of the table, such as monthly partitions written by ``replace_partitions``."""
        paths = [path for key, path in self.parts(table).items() if key in part_keys]
        if not paths:
            return self.spark.sql(table.select_nothing)
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def added_since(self, base: "Version", table: Table) -> DataFrame:
        """Return the rows appended after version ``base``, without scanning older data."""
        return self.read_parts(table, self.parts(table).keys() - base.parts(table))

    def mark(self, name: str, default=None):
        return self._marks.get(name, default)

    def _parts(self, table: Table) -> dict[str, dict]:
        return self._tables[table.name]["parts"] if self.has(table) else {}

    def _highest(self, table: Table) -> dict[str, int]:
        return self._tables[table.name]["highest"] if self.has(table) else {}


class Transaction(Version):
    """Uncommitted changes on top of a base version. A transaction reads its own writes."""

    def __init__(self, root: str, base: Version):
        super().__init__(
            base.spark, base.number, {"tables": base._tables, "marks": base._marks}
        )
        self._root = root
        self._base = base

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._set_parts(table, self._parts(table))

    def clear(self, table: Table) -> None:
        self._set_parts(table, {})

    def adopt(self, table: Table, path: str) -> None:
        """Add existing Parquet data to the table in place. The source files are never modified."""
        path = FileSystemClient(self.spark).qualify(path)
        df = self.spark.read.schema(table.ddl).parquet(path)
        stats_df = df.agg(
            *(
                expr.alias(name)
                for name, expr in _build_manifest_aggregates(table).items()
            )
        )
        self._add_part(table, path, stats_df.first().asDict())

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` by column name, creating the table if needed, and return the number of rows written."""
        folder = self._new_folder(table)
        observed_df, observation = attach_observation(
            self._conform(table, df), **_build_manifest_aggregates(table)
        )
        if table.dated_by:
            self._write(
                observed_df.withColumn("year", year(table.dated_by)), folder, "year"
            )
        else:
            self._write(observed_df, folder)
        self._add_part(
            table,
            f"{folder}/year=*" if table.dated_by else folder,
            stats := observation.get,
        )
        log.info("Wrote %d rows for %s", stats["rows"], table.name)
        return stats["rows"]

    def added(self, table: Table) -> DataFrame:
        """Return the rows that this transaction has written to the table."""
        return self.added_since(self._base, table)

    def replace(self, table: Table, df: DataFrame) -> int:
        self.clear(table)
        return self.append(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, partition_expr: Column
    ) -> None:
        """Overwrite only the partitions present in ``df``, such as months (dynamic partition overwrite)."""
        folder = self._new_folder(table)
        output_df = self._conform(table, df).withColumn("part", partition_expr)
        self._write(output_df.hint("rebalance", "part"), folder, "part")
        partition_dirs = [
            name
            for name in FileSystemClient(self.spark).names(folder)
            if name.startswith("part=")
        ]
        new_parts = {
            name.removeprefix("part="): {"path": f"{folder}/{name}"}
            for name in partition_dirs
        }
        self._set_parts(table, self._parts(table) | new_parts)

    def drop_parts(self, table: Table, part_keys: Collection[str]) -> None:
        """Remove the given parts from the table without deleting their files."""
        self._set_parts(
            table,
            {
                key: part
                for key, part in self._parts(table).items()
                if key not in part_keys
            },
        )

    def rewrite(
        self,
        table: Table,
        row_filter: DataFrameTransform,
        transform: DataFrameTransform,
    ) -> None:
        """Rewrite the files with any row matching ``row_filter``, applying ``transform`` to all of their rows."""
        if not self._parts(table):
            return
        with_file_df = self.read(table).withColumn("file", col("_metadata.file_path"))
        affected_uris = [
            row.file
            for row in row_filter(with_file_df).select("file").distinct().collect()
        ]
        if not affected_uris:
            return
        affected_files = {unquote(urlsplit(uri).path) for uri in affected_uris}
        for key, part in self._parts(table).items():
            part_files = {
                unquote(urlsplit(uri).path)
                for uri in self.read_parts(table, [key]).inputFiles()
            }
            if part_files <= affected_files:
                self.drop_parts(table, [key])
            elif part_files & affected_files:
                remaining_part = {column: part[column] for column in table.ids}
                remaining_part["path"] = _build_file_glob(
                    part["path"], part_files - affected_files
                )
                self._set_parts(table, self._parts(table) | {key: remaining_part})
        df = self.spark.read.schema(table.ddl).parquet(
            *(_escape_glob(unquote(uri)) for uri in affected_uris)
        )
        self.append(table, transform(df))

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` on all its columns, rewriting only the affected files."""
        key_cols = keys_df.columns
        self.rewrite(
            table,
            lambda df: df.join(keys_df, key_cols, "semi"),
            lambda df: df.join(keys_df, key_cols, "anti"),
        )

    def compact(self, table: Table, small_rows: int) -> None:
        """Compact appended folders with fewer than ``small_rows`` rows into one folder of evenly sized files."""
        small_part_keys = [
            key
            for key, part in self._parts(table).items()
            if part.get("rows", small_rows) < small_rows
        ]
        if len(small_part_keys) > 1:
            df = self.read_parts(table, small_part_keys)
            self.drop_parts(table, small_part_keys)
            self.append(table, df.hint("rebalance"))

    def set_mark(self, name: str, value) -> None:
        self._marks[name] = value

    def changed_tables(self) -> list[Table]:
        return [
            table
            for table in self.tables
            if self._tables[table.name] != self._base._tables.get(table.name)
        ]

    def manifest_over(self, latest: Version) -> dict | None:
        """Rebase this transaction onto ``latest`` and return the resulting manifest, or None if nothing changed."""

        def three_way_merge(base: dict, ours: dict, theirs: dict) -> dict:
            changed = {
                name: value for name, value in ours.items() if value != base.get(name)
            }
            if conflicts := [
                name for name in changed if theirs.get(name) != base.get(name)
            ]:
                raise ConcurrentLoadError(
                    f"Changed by another load: {', '.join(conflicts)}"
                )
            return theirs | changed

        tables = three_way_merge(self._base._tables, self._tables, latest._tables)
        marks = three_way_merge(self._base._marks, self._marks, latest._marks)
        return (
            None
            if (tables, marks) == (latest._tables, latest._marks)
            else {"tables": tables, "marks": marks}
        )

    def _set_parts(self, table: Table, parts: dict[str, dict]) -> None:
        all_stats = [
            stats for stats in (self._highest(table), *parts.values()) if stats
        ]
        max_ids = {
            column: max(stats[column] for stats in all_stats)
            for column in table.ids
            if all_stats
        }
        definition = {
            "types": table.types,
            "ids": list(table.ids),
            "dated_by": table.dated_by,
        }
        self._tables[table.name] = definition | {"highest": max_ids, "parts": parts}

    def _add_part(self, table: Table, path: str, stats: dict) -> None:
        new_parts = {uuid.uuid4().hex: {"path": path} | stats} if stats["rows"] else {}
        self._set_parts(table, self._parts(table) | new_parts)

    def _new_folder(self, table: Table) -> str:
        return f"{self._root}/{table.folder}/{uuid.uuid4().hex}"

    @staticmethod
    def _write(df: DataFrame, folder: str, partition_column: str | None = None) -> None:
        with settings(df.sparkSession, SKEW_JOIN_SETTINGS):
            df.write.parquet(folder, partitionBy=partition_column)

    @staticmethod
    def _conform(table: Table, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{column}` AS {dtype}) AS `{column}`"
                for column, dtype in table.types.items()
            )
        )


class Warehouse:
    """The tables stored under ``root``.

    ``catalog_prefix`` namespaces warehouses that share a Spark catalog. It is persisted on registration.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        self.spark = spark
        self._catalog_prefix = catalog_prefix
        self._folders = FileSystemClient(spark)
        self.root = self._folders.qualify(root)
        self.manifests = f"{self.root}/manifests"
        self._last_seen = 0

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(
            self.spark,
            self.root,
            self._catalog_prefix or self.latest().mark(_CATALOG_PREFIX_KEY, ""),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder."""
        warehouse = cls(
            spark, new_folder(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:12]}_"
        )
        log.info("Working in %s", warehouse.root)
        return warehouse

    def reopen(self) -> "Warehouse":
        """Open the same warehouse with no cached state, as a new process would."""
        return Warehouse(self.spark, self.root, self._catalog_prefix)

    def latest(self) -> Version:
        """Return the latest committed version. All reads through one ``Version`` see a consistent snapshot."""
        if not self._last_seen:
            names = [
                name
                for name in self._folders.names(self.manifests)
                if name.endswith(".json")
            ]
            self._last_seen = int(names[-1].removesuffix(".json")) if names else 0
        number = self._last_seen
        while self._folders.exists(self._manifest(number + 1)):
            number += 1
        self._last_seen = number
        manifest = (
            json.loads(self._folders.read_text(self._manifest(number)))
            if number
            else {}
        )
        return Version(self.spark, number, manifest)

    def read(self, table: Table) -> DataFrame:
        return self.latest().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block succeeds and is discarded if it raises."""
        with temporary_tables(self.spark):
            base = self.latest()
            txn = Transaction(self.root, base)
            yield txn
            self._publish(txn)
        if (
            base.mark(_CATALOG_PREFIX_KEY) is not None
            and self.catalog.owner() == self.root
        ):
            self._register(txn.changed_tables())

    def register(self) -> None:
        """Register all tables in the Spark catalog. Subsequent commits keep the catalog in sync."""
        self.catalog.create_namespaces()
        with self.transaction() as txn:
            txn.set_mark(_CATALOG_PREFIX_KEY, self.catalog.prefix)
        self._register(txn.tables)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df``, commit, and return the stored table."""
        table = infer_table(name, df)
        with self.transaction() as txn:
            txn.replace(table, df)
        return self.read(table)

    def new_model_folder(self, name: str) -> str:
        """Return a path for a newly fitted model. Earlier models are retained, and paths sort chronologically."""
        return f"{self.root}/models/{name}/{datetime.now():%Y%m%d-%H%M%S-%f}"

    def _manifest(self, number: int) -> str:
        return f"{self.manifests}/{number:012d}.json"

    def _register(self, tables: list[Table]) -> None:
        version = self.latest()
        self.catalog.register(tables, lambda table: version.parts(table).values())

    def _publish(self, txn: Transaction) -> None:
        while manifest := txn.manifest_over(latest := self.latest()):
            path = self._manifest(latest.number + 1)
            try:
                self._folders.publish_text(path, json.dumps(manifest, indent=1))
                return
            except FileExistsError:
                if not self._folders.exists(path):
                    raise
