"""ISIN validation (ISO 6166)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    conv,
    lit,
    reverse,
    split,
    transform,
    when,
)

_ISIN_PATTERN = r"\A[A-Z]{2}[A-Z0-9]{9}[0-9]\z"


def _passes_luhn(isin: Column) -> Column:
    digits = array_join(transform(split(isin, ""), lambda char: conv(char, 36, 10)), "")
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, index: digit * (index % 2 + 1))
    checksum = aggregate(
        weighted,
        lit(0),
        lambda acc, value: acc + when(value > 9, value - 9).otherwise(value),
    )
    return checksum % 10 == 0


def isin_status(isin: Column) -> Column:
    """Classify an ISIN as 'bad_format', 'bad_check_digit' or 'valid'. The country prefix is not looked up."""
    return (
        when(~isin.rlike(_ISIN_PATTERN), "bad_format")
        .when(_passes_luhn(isin), "valid")
        .otherwise("bad_check_digit")
    )
