"""Gold views over the silver facts and dimensions, each defined by a Spark SQL file in the ``views`` folder."""

from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame

from ledgerlake.functions.names import ATTRIBUTE_SQL, LEVERAGE_PATTERN
from ledgerlake.schema import (
    BUY,
    CHARGE,
    DEPOSIT,
    DIM_DATE,
    DIM_INSTRUMENT,
    DIVIDEND,
    FACT_CASH,
    FACT_TRADES,
    INTEREST,
    SELL,
    STAGING,
    TAX,
    WITHDRAWAL,
    Table,
)
from ledgerlake.silver.dimensions import CALENDAR_SQL
from ledgerlake.sources.snapshot import Snapshot
from ledgerlake.warehouse.catalog import build_folder_select_sql
from ledgerlake.warehouse.store import Warehouse

_VIEWS_DIR = Path(__file__).parent / "views"
_SOURCE_TABLES = (FACT_TRADES, FACT_CASH, DIM_INSTRUMENT, DIM_DATE)
_VIEW_DEFINITIONS_TABLE = "gold.view_definitions"
_SQL_CONSTANTS = {
    "deposit": DEPOSIT,
    "withdrawal": WITHDRAWAL,
    "dividend": DIVIDEND,
    "interest": INTEREST,
    "tax": TAX,
    "charge": CHARGE,
    "leverage": LEVERAGE_PATTERN,
    "named_attributes": ", ".join(ATTRIBUTE_SQL.values()),
}

VIEWS = sorted(path.stem for path in _VIEWS_DIR.glob("*.sql"))


def _render_view_sql(view: str, **sources: str) -> str:
    template = (_VIEWS_DIR / f"{view}.sql").read_text(encoding="utf-8")
    return template.format(**_SQL_CONSTANTS, **sources)


def register_gold_views(warehouse: Warehouse) -> None:
    """Register tables and gold views in the catalog. The views reference silver tables, so they reflect every load."""
    catalog = warehouse.catalog
    sources = {table.short_name: catalog.name(table.name) for table in _SOURCE_TABLES}
    definitions = {f"gold.{view}": _render_view_sql(view, **sources) for view in VIEWS}
    digest = sha256(repr(definitions).encode()).hexdigest()
    with warehouse.transaction() as txn:
        for table in _SOURCE_TABLES:
            txn.create(table)
    warehouse.register()
    with warehouse.transaction() as txn:
        if txn.mark(
            _VIEW_DEFINITIONS_TABLE
        ) != digest or not definitions.keys() <= catalog.views("gold"):
            for name, definition in definitions.items():
                catalog.create_view(name, definition)
            txn.set_mark(_VIEW_DEFINITIONS_TABLE, digest)


def read_gold_view(warehouse: Warehouse, view: str) -> DataFrame:
    return warehouse.spark.table(warehouse.catalog.name(f"gold.{view}"))


def evaluate_gold_view(view: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Evaluate a view against the given fact and dimension DataFrames, keyed by short table name."""
    definition = _render_view_sql(view, **{name: f"{{{name}}}" for name in sources})
    return sources[FACT_TRADES.short_name].sparkSession.sql(definition, **sources)


def _build_source_subqueries(snapshot: Snapshot) -> dict[str, str]:
    """Build subqueries that derive the facts and dimensions from a snapshot, which has no materialized fact tables."""
    instrument_table = Table(
        DIM_INSTRUMENT.name,
        {name: DIM_INSTRUMENT.types[name] for name in DIM_INSTRUMENT.columns[:3]},
    )
    staging, instruments = (
        f"({build_folder_select_sql(table, snapshot.paths(table))})"
        for table in (STAGING, instrument_table)
    )
    is_trade = f"transaction_type IN ('{BUY}', '{SELL}')"
    side = f"if(transaction_type = '{BUY}', 'buy', 'sell')"
    attributes = ", ".join(
        f"{sql} AS {attribute}" for attribute, sql in ATTRIBUTE_SQL.items()
    )
    return {
        FACT_TRADES.short_name: f"(SELECT *, {side} AS side FROM {staging} WHERE {is_trade})",
        FACT_CASH.short_name: f"(SELECT * FROM {staging} WHERE transaction_type IS NULL OR NOT {is_trade})",
        DIM_INSTRUMENT.short_name: f"(SELECT *, {attributes} FROM {instruments})",
        DIM_DATE.short_name: f"({CALENDAR_SQL.format(staging=staging)})",
    }


def register_session_view(view: str, snapshot: Snapshot) -> DataFrame:
    """Register ``gold_<view>`` as a temporary view and return it as a DataFrame.

    The view is stored as SQL text over a warehouse view or a snapshot's folders, so every read reflects the
    current contents of the source tables.
    """
    if snapshot.is_warehouse:
        register_gold_views(snapshot.results)
        definition = f"SELECT * FROM {snapshot.results.catalog.name(f'gold.{view}')}"
    else:
        definition = _render_view_sql(view, **_build_source_subqueries(snapshot))
    snapshot.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW gold_{view} AS\n{definition}")
    return snapshot.spark.table(f"gold_{view}")
