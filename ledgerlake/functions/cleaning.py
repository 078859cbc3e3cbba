"""Parse raw export strings into typed values. Parsers return null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, replace, substring_index, trim, when

NO_BREAK_SPACE = "\u00a0"
MINUS_SIGN = "\u2212"

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_WHOLE_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def normalise_number(text: Column) -> Column:
    """Normalise a Swedish-formatted number: '1 234,50' becomes '1234.50', and a Unicode minus sign becomes '-'."""
    for symbol, replacement in (
        (",", "."),
        (MINUS_SIGN, "-"),
        (" ", ""),
        (NO_BREAK_SPACE, ""),
    ):
        text = replace(text, lit(symbol), lit(replacement))
    return text


def is_number(normalised: Column) -> Column:
    return normalised.rlike(_NUMBER_PATTERN)


def is_whole_number(normalised: Column) -> Column:
    return normalised.rlike(_WHOLE_NUMBER_PATTERN)


def parse_decimal(normalised: Column, decimal_type: str) -> Column:
    """Parse a decimal, rounding half away from zero to the type's scale. Return null on overflow."""
    return when(is_number(normalised), normalised.try_cast(decimal_type))


def parse_int(normalised: Column) -> Column:
    """Parse an integer, allowing an all-zero fractional part such as in '100.0'."""
    return when(
        is_whole_number(normalised), substring_index(normalised, ".", 1).try_cast("int")
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-mm-dd format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
