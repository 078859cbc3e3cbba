"""What the name of an instrument says about it, as in 'BULL OLJA X5 NRV'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_extract, regexp_replace, trim, upper

# Direction and issuer tokens used in certificate names.
BULL = "BULL"
BEAR = "BEAR"
ISSUERS = ("VQX", "NRV", "TLK")

ATTRIBUTES = ("asset", "direction", "issuer")

_DIRECTION_PATTERN = rf"\A({BULL}|{BEAR})(?![^ ])"
_ISSUER_PATTERN = rf"(?<![^ ])({'|'.join(ISSUERS)})\z"
LEVERAGE_PATTERN = r"(?<![^ ])X([0-9]++)(?![^ ])"

_NORMALISED_NAME_SQL = "trim(regexp_replace(upper(instrument_name), '  +', ' '))"
_ASSET_WORDS_SQL = f"regexp_replace({_NORMALISED_NAME_SQL}, r'{_DIRECTION_PATTERN}|{_ISSUER_PATTERN}|{LEVERAGE_PATTERN}', '')"

# Direction is the first token and issuer the last. Asset is the remainder after removing both and the leverage token.
ATTRIBUTE_SQL = {
    "asset": f"nullif(trim(regexp_replace({_ASSET_WORDS_SQL}, '  +', ' ')), '')",
    "direction": f"nullif(regexp_extract({_NORMALISED_NAME_SQL}, r'{_DIRECTION_PATTERN}', 1), '')",
    "issuer": f"nullif(regexp_extract({_NORMALISED_NAME_SQL}, r'{_ISSUER_PATTERN}', 1), '')",
}


def normalise_name(name: Column) -> Column:
    """Uppercase the name, collapse repeated spaces and trim it."""
    return trim(regexp_replace(upper(name), "  +", " "))


def extract_leverage(name: Column) -> Column:
    """Extract the leverage factor, e.g. 5 from 'X5'. Return null if the name has no leverage token."""
    return regexp_extract(upper(name), LEVERAGE_PATTERN, 1).try_cast("double")


def with_name_attributes(df: DataFrame) -> DataFrame:
    """Derive ``asset``, ``direction`` and ``issuer`` from ``instrument_name``. Missing attributes are null."""
    return df.withColumns(
        {attribute: expr(sql) for attribute, sql in ATTRIBUTE_SQL.items()}
    )
