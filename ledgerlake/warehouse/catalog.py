"""Register warehouse tables in the Spark catalog for SQL users and dashboard tools.

The catalog updates only one object at a time. Silver tables that must change atomically are therefore static views over
a single union view, ``silver.published``, and a load replaces only that view. Spark prunes the union to the table
being queried.

The views are backed by external tables in the ``files`` namespace, one per set of published folders. These declare
their schemas, so planning opens no files, and they are immutable, so Spark lists their files once per session.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import SparkSession

from ledgerlake.schema import SILVER_TABLES, Table

LAYERS = ("bronze", "silver", "gold", "ops")
PUBLISHED_SILVER = "silver.published"

_FILES_NAMESPACE = "files"
_NAMESPACE_COMMENT_PREFIX = "Layer of the warehouse at "


def _quote_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _get_external_table_prefix(view: str) -> str:
    """Return the name prefix of the external tables backing ``layer.view``."""
    return f"{view.replace('.', '_')}__"


def _build_path_globs(table: Table, paths: Iterable[str]) -> list[str]:
    """Combine ``paths`` into as few globs as possible: one for the table's own folders and one per other location."""
    suffixes_by_prefix = defaultdict(list)
    for path in paths:
        root, separator, suffix = path.rpartition(
            f"/{table.folder}/" if f"/{table.folder}/" in path else "/"
        )
        suffixes_by_prefix[root + separator].append(suffix)
    return [
        f"{prefix}{{{','.join(suffixes)}}}"
        for prefix, suffixes in suffixes_by_prefix.items()
    ]


def _build_union_sql(table: Table, sources: Iterable[str]) -> str:
    columns = ", ".join(f"`{column}`" for column in table.columns)
    return (
        " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources)
        or table.select_nothing
    )


def build_folder_select_sql(table: Table, paths: Iterable[str]) -> str:
    """Build SQL that reads the table directly from ``paths``. A view using it lists the files again on every read."""
    return _build_union_sql(
        table, (f"parquet.`{pattern}`" for pattern in _build_path_globs(table, paths))
    )


@dataclass(frozen=True)
class Catalog:
    """Manages one namespace per layer of the warehouse at ``root``. ``prefix`` distinguishes multiple warehouses."""

    spark: SparkSession
    root: str
    prefix: str

    def name(self, name: str) -> str:
        """Return the prefixed catalog name for ``layer`` or ``layer.table``."""
        return f"{self.prefix}{name}"

    def views(self, layer: str) -> set[str]:
        """Return the layer's view names as ``layer.view``."""
        view_rows = self.spark.sql(f"SHOW VIEWS IN {self.name(layer)}").collect()
        return {
            f"{layer}.{view.viewName}" for view in view_rows if not view.isTemporary
        }

    def owner(self) -> str | None:
        """Return the owning warehouse's root, or None if the namespaces are absent. Manually created ones count as ours."""
        if not self.spark.catalog.databaseExists(self.name("silver")):
            return None
        comment = self.spark.catalog.getDatabase(self.name("silver")).description or ""
        return (
            comment.removeprefix(_NAMESPACE_COMMENT_PREFIX)
            if comment.startswith(_NAMESPACE_COMMENT_PREFIX)
            else self.root
        )

    def create_namespaces(self) -> None:
        """Create the layer namespaces and, in a new catalog, the initially empty static silver views."""
        if (owner := self.owner()) not in (None, self.root):
            raise ValueError(
                f"The namespace {self.name('silver')} serves {owner}; choose another catalog prefix"
            )
        for layer in (*LAYERS, _FILES_NAMESPACE):
            # Keep the location separate from the data, since dropping a namespace deletes its location.
            comment = _quote_sql_literal(_NAMESPACE_COMMENT_PREFIX + self.root)
            location = _quote_sql_literal(f"{self.root}/namespaces/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name(layer)} COMMENT {comment} LOCATION {location}"
            )
        if not {table.name for table in SILVER_TABLES} | {
            PUBLISHED_SILVER
        } <= self.views("silver"):
            self._switch_silver(lambda _: [])
            for table in SILVER_TABLES:
                from_clause = f"FROM {self.name(PUBLISHED_SILVER)} WHERE table_name = '{table.short_name}'"
                self.create_view(
                    table.name, f"SELECT {', '.join(table.columns)} {from_clause}"
                )

    def register(
        self, tables: Iterable[Table], get_paths: Callable[[Table], Iterable[str]]
    ) -> None:
        """Register views over the tables' folders. Tables outside ``LAYERS`` are internal to jobs and are skipped."""
        silver_names = {table.name for table in SILVER_TABLES}
        public_tables = {
            table.name: table
            for table in tables
            if table.name.partition(".")[0] in LAYERS
        }
        if public_tables.keys() & silver_names:
            self._switch_silver(get_paths)
        for name in sorted(public_tables.keys() - silver_names):
            self._forget_unused_files(name)
            self.create_view(
                name,
                self._select_from_files(
                    name, public_tables[name], get_paths(public_tables[name])
                ),
            )

    def create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(name)} AS\n{query}")

    def _select_from_files(self, view: str, table: Table, paths: Iterable[str]) -> str:
        """Create external tables over ``paths``, named by ``view`` and definition hash, and return SQL to read them."""
        sources = []
        for pattern in _build_path_globs(table, paths):
            # Without skipHiveMetadata, a Hive metastore would treat the glob as a folder path and create it.
            options = f"path {_quote_sql_literal(pattern)}, skipHiveMetadata 'true'"
            definition = f"({table.ddl}) USING parquet OPTIONS ({options})"
            name = self.name(
                f"{_FILES_NAMESPACE}.{_get_external_table_prefix(view)}{sha256(definition.encode()).hexdigest()[:16]}"
            )
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
            sources.append(name)
        return _build_union_sql(table, sources)

    def _forget_unused_files(self, view: str) -> None:
        """Drop the external tables that ``view`` no longer references, keeping their data files.

        This runs before the view is replaced, so a reader that just fetched its definition can still resolve it.
        """
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {self.name(_FILES_NAMESPACE)} LIKE '{_get_external_table_prefix(view)}*'"
        ).collect()
        if len(table_rows) > 1 and self.spark.catalog.tableExists(self.name(view)):
            ((view_ddl,),) = self.spark.sql(
                f"SHOW CREATE TABLE {self.name(view)}"
            ).collect()
            for unused_table in (
                row.tableName
                for row in table_rows
                if not row.isTemporary and row.tableName not in view_ddl
            ):
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {self.name(_FILES_NAMESPACE)}.{unused_table}"
                )

    def _switch_silver(self, get_paths: Callable[[Table], Iterable[str]]) -> None:
        union_types = {
            column: data_type
            for table in SILVER_TABLES
            for column, data_type in table.types.items()
        }

        def build_select_sql(table: Table) -> str:
            columns = ", ".join(
                (
                    column
                    if column in table.types
                    else f"CAST(NULL AS {data_type}) AS {column}"
                )
                for column, data_type in union_types.items()
            )
            source_sql = self._select_from_files(
                PUBLISHED_SILVER, table, get_paths(table)
            )
            return f"SELECT '{table.short_name}' AS table_name, {columns} FROM ({source_sql})"

        self._forget_unused_files(PUBLISHED_SILVER)
        self.create_view(
            PUBLISHED_SILVER, "\nUNION ALL\n".join(map(build_select_sql, SILVER_TABLES))
        )
