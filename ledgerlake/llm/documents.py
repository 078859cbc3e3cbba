"""Shared conventions and helpers for document tables, which have at least ``doc_id`` and ``text`` columns.

- Null text is treated as an empty string.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are distinct documents, ordered by
  content hash. Duplicate rows with the same id and text count as one document.
- Other columns are ignored, regardless of name, unless an operator explicitly references them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def utf8(text: Column | str) -> Column:
    """Return the UTF-8 bytes of ``text``, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key(*extra_content_cols: str) -> Column:
    """Build a struct key that identifies and orders documents. Its ``doc_id`` field holds the original id."""
    return struct(
        col("doc_id").isNull().alias("is_unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64(utf8("text"), *extra_content_cols).alias("variant"),
    )


def replicate_documents(
    docs_df: DataFrame, key: Column, counts_df: DataFrame
) -> DataFrame:
    """For each ``key`` in ``counts_df``, repeat one matching ``docs_df`` row ``copies`` times, keeping all columns."""
    df = docs_df.select(key.alias("key"), struct("*").alias("row")).join(
        counts_df.filter(col("copies") > 0), "key"
    )
    deduped_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("place = 1")
    return deduped_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def seeded_sample(df: DataFrame, id_col: str, limit: int, seed: int) -> DataFrame:
    """Return up to ``limit`` distinct non-null values of ``id_col``, choosing those with the lowest seeded hashes.

    Values whose hash is far above the expected cutoff are filtered out before any shuffle.
    """
    ids_df = df.select(id_col).filter(col(id_col).isNotNull())
    approx_count = ids_df.agg(approx_count_distinct(id_col)).first()[0]
    unit_hash = shiftrightunsigned(xxhash64(lit(seed), id_col), 11) / 2**53
    return (
        ids_df.filter(unit_hash * approx_count <= 2 * limit + 100)
        .distinct()
        .orderBy(unit_hash, id_col)
        .limit(limit)
    )
