"""Equi-joins and as-of joins that tolerate key skew on the probe side."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from ledgerlake.scratch import materialize


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys``, treating null keys as equal.

    No broadcast hint is set: Spark broadcasts ``lookup_df`` itself if it is small. Otherwise adaptive query execution
    splits skewed partitions, which it can do only if both sides come directly from a shuffle. A plain join would reuse
    the partitioning of the aggregation that produced ``lookup_df`` and lose skew handling; a null-safe join preserves
    it because it hashes different expressions.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` inserted, replacing any existing rows that match on ``keys``."""
    return null_safe_join(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def get_values_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from: str,
) -> DataFrame:
    """For each distinct ``keys`` and ``date_col`` in ``df``, return the latest ``history`` values on or before that date.

    ``history`` must have one row per key and ``valid_from`` date. Only the distinct lookup dates are unioned with it,
    so a window partition has at most two rows per calendar day, however many input rows share the key.
    """
    value_cols = [column for column in history.columns if column not in keys]
    history_values = history.select(
        *keys, col(valid_from).alias(date_col), struct(*value_cols).alias("_found")
    )
    lookup_dates = (
        df.filter(col(date_col).isNotNull()).select(*keys, date_col).distinct()
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, col("_found").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        history_values.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_latest", last("_found", ignorenulls=True).over(window))
        .filter(col("_found").isNull())
        .select(*keys, date_col, "_latest.*")
    )


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from: str,
) -> DataFrame:
    """Left join each row to its point-in-time values from ``get_values_as_of``.

    The lookup is materialized first so that Spark knows its size in time to avoid shuffling ``df`` when the lookup is
    small, as it is for exchange rates.
    """
    return null_safe_join(
        df,
        materialize(get_values_as_of(df, history, keys, date_col, valid_from)),
        [*keys, date_col],
    )
