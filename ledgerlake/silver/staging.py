"""Clean and parse bronze rows, and validate staging table constraints."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline_outer,
    length,
    lit,
    struct,
    upper,
    when,
)

from ledgerlake.functions import cleaning
from ledgerlake.functions.dates import round_to_milliseconds
from ledgerlake.schema import MAX_LENGTHS, REQUIRED_COLUMNS, STAGED_FIELDS, Field


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a table constraint."""


def get_unstaged_rows(bronze: DataFrame, staging: DataFrame) -> DataFrame:
    """Return bronze rows that have no corresponding staging row."""
    return bronze.join(
        staging.select(col("bronze_raw_id").alias("raw_id")), "raw_id", "left_anti"
    )


def _text_column(field: Field) -> Column:
    return col(f"_text_{field.raw}")


def _value_column(field: Field) -> Column:
    return col(f"_value_{field.raw}")


def _clean_field(field: Field) -> Column:
    text = cleaning.trim_to_null(col(field.raw))
    if field.type in ("string", "date"):
        return upper(text) if field.is_code else text
    return cleaning.normalise_number(text)


def _parse_field(field: Field) -> Column:
    text = _text_column(field)
    if field.type == "string":
        return when(length(text) <= field.max_length, text)
    if field.type == "date":
        return cleaning.parse_date(text)
    return (
        cleaning.parse_int(text)
        if field.type == "int"
        else cleaning.parse_decimal(text, field.type)
    )


def _reject_reason(field: Field) -> Column:
    """Return the reason code for a field that failed to parse."""
    text = _text_column(field)
    if field.type in ("string", "date"):
        return lit("too_long" if field.type == "string" else "bad_date")
    reason = when(~cleaning.is_number(text), "bad_number")
    if field.type == "int":
        reason = reason.when(~cleaning.is_whole_number(text), "not_whole")
    return reason.otherwise("out_of_range")


def _with_parsed_values(bronze: DataFrame) -> DataFrame:
    """Add each field's cleaned text and its typed value."""
    cleaned_df = bronze.withColumns(
        {f"_text_{field.raw}": _clean_field(field) for field in STAGED_FIELDS}
    )
    return cleaned_df.withColumns(
        {f"_value_{field.raw}": _parse_field(field) for field in STAGED_FIELDS}
    )


def _is_invalid(field: Field) -> Column:
    return _text_column(field).isNotNull() & _value_column(field).isNull()


def _lineage_reject_reason() -> Column:
    source_file = col("source_file")
    return when(source_file.isNull(), "missing").when(
        length(source_file) > MAX_LENGTHS["source_file"], "too_long"
    )


def parse_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Parse bronze rows into typed staging columns with an ``is_rejected`` flag. Rejected rows retain ``raw_fields``.

    Text is trimmed, codes are upper-cased, and Swedish number formats are accepted. Missing field values are allowed.
    """
    is_rejected = reduce(
        or_, map(_is_invalid, STAGED_FIELDS), _lineage_reject_reason().isNotNull()
    )
    return (
        _with_parsed_values(bronze)
        .withColumn("is_rejected", is_rejected)
        .select(
            col("raw_id").alias("bronze_raw_id"),
            *(_value_column(field).alias(field.staged) for field in STAGED_FIELDS),
            "source_file",
            round_to_milliseconds(col("loaded_at")).alias("loaded_at"),
            "is_rejected",
            when(
                col("is_rejected"), array(*(field.raw for field in STAGED_FIELDS))
            ).alias("raw_fields"),
        )
    )


def extract_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return one row per invalid field of each rejected row, with its raw value and reject reason.

    Reasons are computed here, on the few rejected rows, to keep the code that runs on every row small.
    """
    raw_fields = (
        col("raw_fields")[index].alias(field.raw)
        for index, field in enumerate(STAGED_FIELDS)
    )
    rejected_df = parsed_df.filter("is_rejected").select(
        col("bronze_raw_id").alias("raw_id"), "source_file", *raw_fields
    )
    reasons = {
        field.raw: when(_is_invalid(field), _reject_reason(field))
        for field in STAGED_FIELDS
    }
    field_results = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            reason.alias("reason"),
        )
        for name, reason in (
            reasons | {"source_file": _lineage_reject_reason()}
        ).items()
    ]
    exploded_df = _with_parsed_values(rejected_df).select(
        "raw_id", inline_outer(array(*field_results)), "source_file"
    )
    return exploded_df.filter(col("reason").isNotNull())


def row_violations() -> dict[str, Column]:
    """Map each staging not-null and length constraint name to a predicate that is true for violating rows."""
    null_checks = {
        f"{column}_not_null": col(column).isNull() for column in REQUIRED_COLUMNS
    }
    return null_checks | {
        f"{column}_length": length(column) > limit
        for column, limit in MAX_LENGTHS.items()
    }


def validate_new_rows(df: DataFrame, highest_id: int) -> None:
    """Raise ``ConstraintError`` if new rows violate a staging not-null, length or primary key constraint.

    Primary keys must be unique and greater than ``highest_id``, the table's current maximum.
    """
    primary_key = col("stg_transaction_id")
    checks = {
        name: count_if(is_violated) for name, is_violated in row_violations().items()
    }
    checks["primary_key"] = (
        F.count("*") - count_distinct(primary_key) + count_if(primary_key <= highest_id)
    )
    counts = (
        df.agg(*(count.alias(name) for name, count in checks.items())).first().asDict()
    )
    if violations := {name: count for name, count in counts.items() if count}:
        raise ConstraintError(f"New staging rows break constraints: {violations}")
