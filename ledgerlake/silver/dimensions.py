"""The instrument and date dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from ledgerlake.functions.names import with_name_attributes
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.numbering import with_row_number

TRACKED_COLUMNS = ("instrument_name", "instrument_currency")

CALENDAR_SQL = """
SELECT
    year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS date_key,
    calendar_date,
    year(calendar_date) AS calendar_year,
    quarter(calendar_date) AS calendar_quarter,
    month(calendar_date) AS calendar_month,
    date_format(make_date(2000, month(calendar_date), 15), 'MMMM') AS month_name,
    extract(YEAROFWEEK FROM calendar_date) AS iso_year,
    weekofyear(calendar_date) AS iso_week,
    weekday(calendar_date) + 1 AS iso_weekday,
    weekday(calendar_date) >= 5 AS is_weekend
FROM (
    SELECT
        unix_date(make_date(year(min(transaction_date)), 1, 1)) AS first_day,
        unix_date(make_date(year(max(transaction_date)), 12, 31)) AS last_day
    FROM {staging}
)
LATERAL VIEW explode(transform(sequence(first_day, last_day), day -> date_from_unix_date(day))) AS calendar_date
"""


def latest_observation(column: str) -> Column:
    """Build an aggregate for a staging column's latest non-null value, as a struct of sort keys followed by ``value``.

    Rows with a null date sort as oldest. Partial results can be merged by taking their maximum.
    """
    observation = struct(
        "transaction_date",
        "bronze_raw_id",
        "stg_transaction_id",
        col(column).alias("value"),
    )
    return F.max(when(col(column).isNotNull(), observation))


def instrument_sightings(staging: DataFrame) -> DataFrame:
    """Return the latest name and currency observations for each ISIN."""
    with_isin_df = staging.filter(col("isin").isNotNull())
    return with_isin_df.groupBy("isin").agg(
        *(latest_observation(column).alias(column) for column in TRACKED_COLUMNS)
    )


def merge_observations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return (
        old_df.unionByName(new_df)
        .groupBy("isin")
        .agg(*(F.max(column).alias(column) for column in TRACKED_COLUMNS))
    )


def merge_instruments(
    dimension: DataFrame, observations: DataFrame, highest_id: int
) -> DataFrame:
    """Upsert observations into the dimension (SCD Type 1), tracking changes in ``previous_id`` and ``merge_action``.

    Existing rows keep their surrogate keys and are updated with the observed name and currency. New ISINs get
    sequential keys starting at ``highest_id + 1``.
    """
    updates_df = observations.select(
        "isin",
        *(col(column)["value"].alias(f"new_{column}") for column in TRACKED_COLUMNS),
    )
    merged_columns = [
        coalesce(f"new_{column}", column).alias(column) for column in TRACKED_COLUMNS
    ]
    is_unchanged = struct(*merged_columns) == struct(*TRACKED_COLUMNS)
    existing_df = null_safe_join(dimension, updates_df, ["isin"]).select(
        "instrument_id",
        col("instrument_id").alias("previous_id"),
        "isin",
        *merged_columns,
        when(is_unchanged, "unchanged").otherwise("updated").alias("merge_action"),
    )
    unmatched_df = updates_df.join(
        dimension.select("isin").distinct(), "isin", "left_anti"
    )
    inserted_df = with_row_number(
        unmatched_df, ["isin"], "instrument_id", highest_id
    ).select(
        "instrument_id",
        lit(None).cast("bigint").alias("previous_id"),
        "isin",
        *(col(f"new_{column}").alias(column) for column in TRACKED_COLUMNS),
        lit("inserted").alias("merge_action"),
    )
    return with_name_attributes(existing_df.unionByName(inserted_df))


def instrument_ids(dimension: DataFrame) -> DataFrame:
    """Map each ISIN to its ``instrument_id``, using the lowest ID if the dimension has duplicate ISINs."""
    return (
        dimension.filter(col("isin").isNotNull())
        .groupBy("isin")
        .agg(F.min("instrument_id").alias("instrument_id"))
    )


def instruments_with_attributes(dimension: DataFrame) -> DataFrame:
    """Return each ISIN's name and name-derived attributes, using the row with the lowest ``instrument_id``."""
    by_isin = dimension.filter(col("isin").isNotNull()).groupBy("isin")
    return with_name_attributes(
        by_isin.agg(min_by("instrument_name", "instrument_id").alias("instrument_name"))
    )


def build_calendar(staging: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day, covering full years from the earliest to the latest transaction."""
    return staging.sparkSession.sql(CALENDAR_SQL, staging=staging)
