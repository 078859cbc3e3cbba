"""Schema definitions for export files and warehouse tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """One export column: its header, its bronze name, and its staging name and type."""

    header: str
    raw: str
    staged: str | None = None
    type: str = "string"
    max_length: int | None = None
    is_code: bool = False


# Export columns, in the order the broker writes them.
EXPORT_FIELDS = (
    Field("Datum", "datum", "transaction_date", "date"),
    Field("Konto", "konto", "account", max_length=50),
    Field(
        "Typ av transaktion", "typ_av_transaktion", "transaction_type", max_length=50
    ),
    Field(
        "Värdepapper/beskrivning",
        "vardepapper_beskrivning",
        "instrument_name",
        max_length=150,
    ),
    Field("Antal", "antal", "quantity", "int"),
    Field("Kurs", "kurs", "price", "decimal(10,4)"),
    Field("Belopp", "belopp", "amount", "decimal(10,2)"),
    Field(
        "Transaktionsvaluta",
        "transaktionsvaluta",
        "transaction_currency",
        max_length=3,
        is_code=True,
    ),
    Field("Courtage", "courtage", "fee", "decimal(10,2)"),
    Field("Valutakurs", "valutakurs"),
    Field(
        "Instrumentvaluta",
        "instrumentvaluta",
        "instrument_currency",
        max_length=3,
        is_code=True,
    ),
    Field("ISIN", "isin", "isin", max_length=12, is_code=True),
    Field("Resultat", "resultat", "result", "decimal(10,2)"),
)

# Export field values that are treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Broker transaction types that the jobs handle explicitly.
BUY = "Köp"
SELL = "Sälj"
DEPOSIT = "Insättning"
WITHDRAWAL = "Uttag"
DIVIDEND = "Utdelning"
INTEREST = "Ränta"
TAX = "Preliminärskatt"
CHARGE = "Avgift"

HOME_CURRENCY = "SEK"

HEADERS = [field.header for field in EXPORT_FIELDS]
RAW_COLUMNS = [field.raw for field in EXPORT_FIELDS]
STAGED_FIELDS = [field for field in EXPORT_FIELDS if field.staged]
BOOKING_COLUMNS = [field.staged for field in STAGED_FIELDS]

MAX_LENGTHS = {
    field.staged: field.max_length for field in STAGED_FIELDS if field.max_length
} | {"source_file": 255}
REQUIRED_COLUMNS = ("bronze_raw_id", "source_file", "loaded_at")


@dataclass(frozen=True)
class Table:
    """A warehouse table: ``layer.name`` and its columns with their Spark SQL types.

    ``ids`` are the columns that increase across loads. Each write records their high-water marks for the next one.
    ``dated_by`` is a date column whose year partitions each write, so date filters can skip files.
    """

    name: str
    types: dict[str, str]
    ids: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def short_name(self) -> str:
        """The table name without the layer prefix."""
        return self.name.partition(".")[2]

    @property
    def folder(self) -> str:
        return self.name.replace(".", "/")

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )

    @property
    def select_nothing(self) -> str:
        """A SQL query that returns an empty result with the table's schema."""
        nulls = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{column}`"
            for column, data_type in self.types.items()
        )
        return f"SELECT {nulls} WHERE false"


_LINEAGE_COLUMNS = {"source_file": "string", "loaded_at": "timestamp_ntz"}
_STAGING_IDS = {"stg_transaction_id": "bigint", "bronze_raw_id": "bigint"}
_FACT_KEYS = _STAGING_IDS | {
    "date_key": "int",
    "transaction_date": "date",
    "account": "string",
    "instrument_id": "bigint",
    "isin": "string",
}

BRONZE = Table(
    "bronze.transactions",
    {"raw_id": "bigint"} | dict.fromkeys(RAW_COLUMNS, "string") | _LINEAGE_COLUMNS,
    ids=("raw_id",),
)

BRONZE_ARCHIVE = Table("bronze.archived_transactions", BRONZE.types)

# The name of every file that has ever had rows in bronze.
LOADED_FILES = Table("bronze.loaded_files", {"file_name": "string"})

STAGING = Table(
    "silver.stg_transactions",
    _STAGING_IDS
    | {field.staged: field.type for field in STAGED_FIELDS}
    | _LINEAGE_COLUMNS,
    ids=tuple(_STAGING_IDS),
)

REJECTS = Table(
    "silver.rejects",
    {
        "raw_id": "bigint",
        "column_name": "string",
        "raw_value": "string",
        "reason": "string",
        "source_file": "string",
    },
    ids=("raw_id",),
)

DIM_INSTRUMENT = Table(
    "silver.dim_instrument",
    {
        "instrument_id": "bigint",
        "isin": "string",
        "instrument_name": "string",
        "instrument_currency": "string",
        "asset": "string",
        "direction": "string",
        "issuer": "string",
    },
    ids=("instrument_id",),
)

DIM_DATE = Table(
    "silver.dim_date",
    {
        "date_key": "int",
        "calendar_date": "date",
        "calendar_year": "int",
        "calendar_quarter": "int",
        "calendar_month": "int",
        "month_name": "string",
        "iso_year": "int",
        "iso_week": "int",
        "iso_weekday": "int",
        "is_weekend": "boolean",
    },
)

FACT_TRADES = Table(
    "silver.fact_trades",
    _FACT_KEYS
    | {
        "side": "string",
        "quantity": "int",
        "price": "decimal(10,4)",
        "amount": "decimal(10,2)",
        "fee": "decimal(10,2)",
        "result": "decimal(10,2)",
        "transaction_currency": "string",
    },
    ids=("stg_transaction_id",),
    dated_by="transaction_date",
)

FACT_CASH = Table(
    "silver.fact_cash_movements",
    _FACT_KEYS
    | {
        "transaction_type": "string",
        "description": "string",
        "quantity": "int",
        "amount": "decimal(10,2)",
        "transaction_currency": "string",
    },
    ids=("stg_transaction_id",),
    dated_by="transaction_date",
)

# An archive of the landing folder, one row per file.
EXPORT_ARCHIVE = Table(
    "bronze.export_files",
    {"file_name": "string", "arrived_at": "timestamp_ntz", "content": "binary"},
)

# Instrument naming rules and labelled names, both maintained manually.
RULES = Table(
    "silver.instrument_rules",
    {
        "rule_id": "bigint",
        "rule_priority": "int",
        "target_attribute": "string",
        "name_pattern": "string",
        "assigned_value": "string",
    },
)

LABELS = Table(
    "silver.instrument_labels",
    {"label_id": "bigint", "instrument_name": "string", "asset_class": "string"},
)

MARKET_PRICES = Table(
    "silver.market_prices",
    {
        "price_id": "bigint",
        "isin": "string",
        "price_date": "date",
        "close_sek": "decimal(10,4)",
    },
)

FILE_LOG = Table(
    "ops.file_log",
    {
        "run_no": "int",
        "file_name": "string",
        "status": "string",
        "rows_loaded": "bigint",
        "error_line": "bigint",
        "error_text": "string",
        "missing_columns": "string",
        "read_at": "timestamp_ntz",
    },
)

RUN_LOG = Table(
    "ops.run_log",
    {
        "run_no": "int",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "new_files": "bigint",
        "unreadable_files": "bigint",
        "rows_loaded": "bigint",
        "bronze_rows": "bigint",
        "silver_ran": "boolean",
        "status": "string",
        "error": "string",
    },
)

# Listed in dependency order.
SILVER_TABLES = (STAGING, DIM_INSTRUMENT, FACT_TRADES, FACT_CASH)
