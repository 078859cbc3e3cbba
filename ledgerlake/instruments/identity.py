"""Entity resolution for instrument names and ISINs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    length,
    levenshtein,
    lit,
    min_by,
    sequence,
    struct,
    substr,
    transform,
    upper,
    xxhash64,
)

from ledgerlake.functions.bookings import drop_nulls, filter_trades
from ledgerlake.functions.cleaning import trim_to_null
from ledgerlake.functions.names import normalise_name
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.scratch import materialize
from ledgerlake.session import shuffle_partitions


def build_name_history(staging: DataFrame) -> DataFrame:
    """Build an SCD type 2 history of each ISIN's name, using the most frequent name on each day."""
    name = col("instrument_name")
    daily_names = (
        drop_nulls(staging, "isin", "instrument_name", "transaction_date")
        .groupBy("isin", "transaction_date", name)
        .count()
        .groupBy("isin", "transaction_date")
        .agg(
            F.min(struct(-col("count"), name))["instrument_name"].alias(
                "instrument_name"
            )
        )
    )
    date_window = Window.partitionBy("isin").orderBy("transaction_date")
    versions = (
        daily_names.withColumn(
            "is_renamed", ~name.eqNullSafe(lag(name).over(date_window))
        )
        .withColumn("version_no", count_if("is_renamed").over(date_window).cast("int"))
        .groupBy("isin", "version_no", name)
        .agg(
            F.min("transaction_date").alias("valid_from"),
            count("*").cast("int").alias("days_seen"),
        )
    )
    valid_to = date_sub(
        lead("valid_from").over(Window.partitionBy("isin").orderBy("version_no")), 1
    )
    return versions.select(
        "isin",
        "version_no",
        name,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "days_seen",
    )


def with_deletion_variants(spellings: DataFrame) -> DataFrame:
    """Explode each spelling into ``variant`` hashes of itself and of each single-character deletion.

    Spellings within edit distance 1 share a variant. Spark's size estimate ignores the explode, so repartition
    explicitly and hint a sort-merge join to prevent a broadcast.
    """
    text = col(spellings.columns[0])

    def hash_without_char(position: Column) -> Column:
        return xxhash64(
            concat(substr(text, lit(1), position - 1), substr(text, position + 1))
        )

    variants = array_distinct(
        transform(sequence(lit(1), length(text) + 1), hash_without_char)
    )
    repartitioned = spellings.repartition(
        shuffle_partitions(spellings.sparkSession), xxhash64(text)
    )
    return repartitioned.withColumn("variant", explode(variants)).hint("merge")


def suggest_instruments(staging: DataFrame, dimension: DataFrame) -> DataFrame:
    """Match each name traded without an ISIN to the dimension by normalised name, falling back to edit distance 1.

    Distinct spellings are joined on their deletion variants, which gives no false negatives. The spellings per variant
    are bounded by the number of single-character insertions, so the join scales linearly rather than quadratically.
    Both sides of every join grow with the number of names, so neither is broadcast.
    """
    unresolved = materialize(
        filter_trades(staging, "instrument_name")
        .filter(col("isin").isNull())
        .groupBy("instrument_name")
        .agg(count("*").alias("trade_count"))
        .withColumn("spelling", normalise_name(col("instrument_name")))
    )
    known = materialize(
        drop_nulls(dimension, "isin", "instrument_name")
        .groupBy(normalise_name(col("instrument_name")).alias("known_spelling"), "isin")
        .agg(F.min("instrument_id").alias("instrument_id"))
    )
    spellings = unresolved.select("spelling").distinct()
    known_spellings = known.select("known_spelling").distinct()
    is_exact = col("spelling") == col("known_spelling")
    fuzzy_pairs = (
        with_deletion_variants(
            spellings.join(known_spellings.hint("merge"), is_exact, "left_anti")
        )
        .join(with_deletion_variants(known_spellings), "variant")
        .filter(levenshtein("spelling", "known_spelling", 1) == 1)
        .select("spelling", "known_spelling")
        .distinct()
    )
    pairs = spellings.withColumn("known_spelling", col("spelling")).union(fuzzy_pairs)
    matches = (
        null_safe_join(known, pairs.hint("merge"), ["known_spelling"], "inner")
        .groupBy("spelling")
        .agg(
            F.min((~is_exact).cast("int")).alias("name_distance"),
            count_distinct("isin").alias("candidate_count"),
            F.min("instrument_id").alias("instrument_id"),
            min_by("isin", "instrument_id").alias("isin"),
        )
    )
    return (
        unresolved.join(matches.hint("merge"), "spelling", "left")
        .fillna({"candidate_count": 0})
        .select(
            "instrument_name",
            "trade_count",
            "name_distance",
            "candidate_count",
            "instrument_id",
            "isin",
        )
    )


def build_identity_groups(staging: DataFrame) -> DataFrame:
    """Map each ISIN to the lowest ISIN connected to it by shared names, across any number of renames and reissues.

    ISINs that share a name get one edge each to the lowest of them, rather than pairwise edges.
    """
    isin_names = materialize(
        drop_nulls(staging, "isin")
        .select("isin", trim_to_null(upper("instrument_name")).alias("name_key"))
        .distinct()
    )
    named_isins = drop_nulls(isin_names, "name_key")
    hubs = named_isins.groupBy("name_key").agg(F.min("isin").alias("hub"))
    components = connected_components(
        null_safe_join(named_isins, hubs, ["name_key"]).select("isin", "hub")
    )
    members = (
        isin_names.select("isin")
        .distinct()
        .join(components.withColumnRenamed("node", "isin"), "isin", "left")
        .select("isin", coalesce("root", "isin").alias("group_isin"))
    )
    # Each name belongs only to its hub's group, so counting by hub avoids double counting.
    names_per_hub = hubs.groupBy(col("hub").alias("isin")).agg(
        count("*").alias("names")
    )
    group_sizes = (
        members.join(names_per_hub, "isin", "left")
        .groupBy("group_isin")
        .agg(
            count("*").alias("group_size"),
            coalesce(F.sum("names"), lit(0)).alias("group_names"),
        )
    )
    return null_safe_join(members, group_sizes, ["group_isin"])
