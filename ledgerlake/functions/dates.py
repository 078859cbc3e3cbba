"""Calendar expressions that depend on neither locale nor session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    concat,
    date_from_unix_date,
    dayofmonth,
    explode,
    extract,
    get,
    last_day,
    lit,
    lpad,
    make_dt_interval,
    month,
    sequence,
    transform,
    unix_date,
    weekofyear,
    when,
    year,
)


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def date_key(date: Column) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def month_label(date: Column) -> Column:
    """Format the date as year and month, e.g. '2025-01'."""
    return concat(_zero_pad(year(date), 4), lit("-"), _zero_pad(month(date), 2))


def iso_year(date: Column) -> Column:
    return extract(lit("YEAROFWEEK"), date)


def iso_week_label(date: Column) -> Column:
    """Format the date as ISO year and week, e.g. '2025-W01'."""
    return concat(
        _zero_pad(iso_year(date), 4), lit("-W"), _zero_pad(weekofyear(date), 2)
    )


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    return explode(
        transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)
    )


def explode_month_ends(start: Column, end: Column) -> Column:
    """Generate one row per month end from the month of ``start`` to the month of ``end``, inclusive."""
    months = (year(end) - year(start)) * 12 + month(end) - month(start)
    return explode(
        transform(
            sequence(lit(0), months), lambda offset: last_day(add_months(start, offset))
        )
    )


def round_to_milliseconds(timestamp: Column) -> Column:
    """Round a local timestamp half up to millisecond precision."""
    seconds = extract(lit("SECOND"), timestamp)
    zero = lit(0)
    return timestamp + make_dt_interval(zero, zero, zero, F.round(seconds, 3) - seconds)


def count_dates_on_or_before(dates: Column | str, cutoff: Column) -> Column:
    """Count ``dates`` on or before ``cutoff`` by binary search. They must be sorted, distinct and within one year."""
    steps = lit([1 << power for power in reversed(range((366).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(dates, acc + step - 1) <= cutoff, acc + step
        ).otherwise(acc),
    )
