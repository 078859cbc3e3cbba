"""Read and write a bronze table in a relational database over JDBC."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.operators.joins import null_safe_join
from ledgerlake.schema import BRONZE
from ledgerlake.scratch import is_local_mode, materialize, new_folder, temporary_tables

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.ledgerlake.jdbc."
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection settings for the bronze table. ``properties`` holds JDBC options such as user and password."""

    url: str
    table: str = "bronze_transactions"
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build a ``Database`` from the ``spark.ledgerlake.jdbc.*`` settings, or return None if ``url`` is unset."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        table = options.pop("table", cls.table)
        connections = int(options.pop("connections", cls.connections))
        return cls(url, table, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Configure a new embedded Derby database for local trial runs. Remote executors cannot connect to it."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
            )
        db_path = new_folder(spark, "database").removeprefix("file:")
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.field", "java.lang.System.err"
        )
        return cls(f"jdbc:derby:{db_path};create=true")


@contextmanager
def _open_statement(spark: SparkSession, database: Database) -> Iterator:
    properties = spark._jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        yield connection.createStatement()
    finally:
        connection.close()


def _write(df: DataFrame, database: Database, table: str, mode: str) -> None:
    writer = df.write.option("numPartitions", database.connections).option(
        "batchsize", 10_000
    )
    writer.jdbc(database.url, table, mode, database.properties)


def _quote_identifier(spark: SparkSession, database: Database, column: str) -> str:
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier(column)


def _fetch_one(
    spark: SparkSession, database: Database, columns: str, table: str
) -> tuple:
    return tuple(
        spark.read.jdbc(
            database.url,
            f"(SELECT {columns} FROM {table}) t",
            properties=database.properties,
        ).first()
    )


def read_table(spark: SparkSession, database: Database) -> DataFrame:
    """Read the table in parallel, partitioned by ``raw_id`` range.

    Predicate pushdown is disabled so that filters use Spark's exact comparisons.
    """
    raw_id = _quote_identifier(spark, database, "raw_id")
    min_id, max_id = _fetch_one(
        spark,
        database,
        f"MIN({raw_id}) AS low_id, MAX({raw_id}) AS high_id",
        database.table,
    )
    reader = spark.read.options(
        preferTimestampNTZ=True, pushDownPredicate=False, fetchsize=10_000
    )
    return reader.jdbc(
        database.url,
        database.table,
        "raw_id",
        min_id or 0,
        max_id or 0,
        database.connections,
        properties=database.properties,
    )


def _execute_transaction(
    spark: SparkSession, database: Database, statements: list[str]
) -> None:
    """Execute the statements in a single transaction."""
    with _open_statement(spark, database) as statement:
        connection = statement.getConnection()
        connection.setAutoCommit(False)
        try:
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise


def _try_atomic_append(
    spark: SparkSession, rows_by_table: dict[str, DataFrame], database: Database
) -> bool:
    """Stage each table's rows in a temporary table, then insert them into the target tables in one transaction.

    Return False without appending if a staged row count does not match, e.g. because a task retry wrote duplicates.
    """
    insert_statements = []
    with ExitStack() as cleanup_stack:
        for table, df in rows_by_table.items():
            temp_table = f"{table}_{uuid.uuid4().hex[:12]}"
            _write(df.limit(0), database, temp_table, "error")
            cleanup_stack.callback(
                _execute_transaction, spark, database, [f"DROP TABLE {temp_table}"]
            )
            _write(df, database, temp_table, "append")
            if _fetch_one(spark, database, "COUNT(*) AS row_count", temp_table) != (
                df.count(),
            ):
                return False
            columns = ", ".join(
                _quote_identifier(spark, database, column) for column in df.columns
            )
            insert_statements.append(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {temp_table}"
            )
        _execute_transaction(spark, database, insert_statements)
    return True


def append_new_files(bronze: DataFrame, database: Database) -> int:
    """Atomically append rows from files that are not yet loaded, and return the number of rows appended.

    Creates the table if needed, along with a ``<table>_files`` manifest with one row per file, so only the first run
    scans the main table for file names. Names are compared in Spark, as database collations may ignore case or spaces.
    """
    spark = bronze.sparkSession
    files_table = f"{database.table}_files"
    incoming_df = bronze.filter(col("source_file").isNotNull()).select(*BRONZE.columns)
    _write(incoming_df.limit(0), database, database.table, "ignore")
    _write(incoming_df.select("source_file").limit(0), database, files_table, "ignore")
    with temporary_tables(spark):
        manifest_df = materialize(
            spark.read.jdbc(database.url, files_table, properties=database.properties)
        )
        untracked_files_df = (
            read_table(spark, database)
            if manifest_df.isEmpty()
            else manifest_df.limit(0)
        ).select("source_file")
        new_rows_df = materialize(
            null_safe_join(
                incoming_df,
                manifest_df.union(untracked_files_df).distinct(),
                ["source_file"],
                "left_anti",
            )
        )
        new_files_df = materialize(
            new_rows_df.select("source_file").union(untracked_files_df).distinct()
        )
        row_count = new_rows_df.count()
        rows_by_table = {database.table: new_rows_df, files_table: new_files_df}
        if not new_files_df.isEmpty() and not any(
            _try_atomic_append(spark, rows_by_table, database)
            for _ in range(_MAX_WRITE_ATTEMPTS)
        ):
            raise RuntimeError(
                f"The rows did not arrive exactly once in {_MAX_WRITE_ATTEMPTS} attempts; none was appended."
            )
    log.info("Appended %d rows to %s", row_count, database.table)
    return row_count
