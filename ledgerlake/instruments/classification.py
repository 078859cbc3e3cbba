"""Classify traded instrument names by asset, direction and issuer, using naming patterns or a rule table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    levenshtein,
    like,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    sequence,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

from ledgerlake.functions.bookings import drop_nulls, filter_trades
from ledgerlake.functions.names import ATTRIBUTES, with_name_attributes
from ledgerlake.instruments.identity import with_deletion_variants
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.scratch import materialize
from ledgerlake.session import shuffle_partitions

MAX_COMPILED_RULES = 500
_ANCHOR_LENGTH = 3


def count_trades_by_name(staging: DataFrame) -> DataFrame:
    return (
        filter_trades(staging, "instrument_name")
        .groupBy("instrument_name")
        .agg(F.count("*").alias("trade_count"))
    )


def classify_by_pattern(staging: DataFrame) -> DataFrame:
    return with_name_attributes(count_trades_by_name(staging)).select(
        "instrument_name", *ATTRIBUTES, "trade_count"
    )


def _with_anchors(rules: DataFrame) -> DataFrame:
    """Add ``anchor``, a substring of every name that matches the pattern, and its word count, ``anchor_words``.

    The anchor is the sequence of whole words in the pattern's longest literal, with a space at either end. If the
    literal's prefix is longer, or there are no whole words, the prefix is used instead and the word count is 0.
    """
    padded = concat(lit(" "), "name_pattern", lit(" "))
    literals = transform(
        split(padded, "[%_]"),
        lambda text: struct(F.length(trim(text)), text.alias("text")),
    )
    longest = array_max(literals)["text"]
    words = regexp_extract(longest, "(?s) .* ", 0)
    prefix = substring(trim(longest), 1, _ANCHOR_LENGTH)
    use_words = (words != "") & (F.length(trim(words)) >= F.length(prefix))
    return rules.withColumns(
        {
            "anchor": when(use_words, words).otherwise(prefix),
            "anchor_words": when(use_words, F.size(split(words, " ")) - 2).otherwise(0),
        }
    )


def _pieces(text: Column, word_counts: list[int]) -> Column:
    """Return the candidate anchors in ``text``: word n-grams for each of ``word_counts``, character n-grams for 0."""
    words = split(text, " ")
    counts = lit([count for count in word_counts if count]).cast("array<int>")

    def word_ngrams_at(start: Column) -> Column:
        return transform(
            F.filter(counts, lambda count: start + count <= F.size(words) + 1),
            lambda count: concat(
                lit(" "), array_join(F.slice(words, start, count), " "), lit(" ")
            ),
        )

    def char_ngrams_at(start: Column) -> Column:
        return transform(
            sequence(lit(0), lit(_ANCHOR_LENGTH)),
            lambda length: substr(text, start, length),
        )

    ngrams = transform(sequence(lit(1), F.size(words)), word_ngrams_at)
    if 0 in word_counts:
        ngrams = concat(
            ngrams, transform(sequence(lit(1), F.length(text) + 1), char_ngrams_at)
        )
    return array_distinct(flatten(ngrams))


def _find_candidate_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each name to the rules whose anchor occurs in its ``upper_name``."""
    anchored_rules = _with_anchors(rules)
    (word_counts,) = anchored_rules.agg(collect_set("anchor_words")).first()
    repartitioned = names.repartition(
        shuffle_partitions(names.sparkSession), "upper_name"
    )
    name_anchors = repartitioned.withColumn(
        "anchor", explode(_pieces(col("upper_name"), word_counts))
    )
    return name_anchors.join(anchored_rules.hint("shuffle_hash"), "anchor")


def match_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each name to every rule whose LIKE pattern matches it in upper case ('%' and '_' are wildcards).

    A small rule table is compiled into a single expression that is evaluated per name. A larger one is equi-joined
    to the names on each rule's anchor. The rule with the lowest ``precedence`` wins.
    """
    upper_name = col("upper_name")
    pattern = replace(col("name_pattern"), lit("\\"), lit("\\\\"))
    rules = drop_nulls(rules, "name_pattern")
    upper_names = names.withColumn("upper_name", upper("instrument_name"))
    rule_rows = rules.select("rule_id", pattern).take(MAX_COMPILED_RULES + 1)
    if 0 < len(rule_rows) <= MAX_COMPILED_RULES:
        hits = array(
            *(
                when(upper_name.like(text), rule_id).cast("bigint")
                for rule_id, text in rule_rows
            )
        )
        matches = upper_names.withColumn("rule_id", explode(array_compact(hits))).join(
            broadcast(rules), "rule_id"
        )
    else:
        matches = _find_candidate_rules(upper_names, rules).filter(
            like(upper_name, pattern)
        )
    precedence = struct(
        col("rule_priority").isNull(), "rule_priority", "rule_id", "assigned_value"
    )
    return matches.select(
        *names.columns, "rule_id", "target_attribute", precedence.alias("precedence")
    )


def classify_by_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each attribute's value and winning rule id to ``names``. The lowest priority wins, then the lowest id."""
    winning_rules = (
        match_rules(
            names.select("instrument_name"),
            rules.filter(col("target_attribute").isin(*ATTRIBUTES)),
        )
        .groupBy("instrument_name")
        .agg(
            *(
                F.min(when(col("target_attribute") == name, col("precedence"))).alias(
                    name
                )
                for name in ATTRIBUTES
            )
        )
    )
    return names.join(winning_rules, "instrument_name", "left").select(
        *names.columns,
        *(col(name)["assigned_value"].alias(name) for name in ATTRIBUTES),
        *(col(name)["rule_id"].alias(f"{name}_rule_id") for name in ATTRIBUTES),
    )


def with_rule_attributes(dimension: DataFrame, rules: DataFrame) -> DataFrame:
    """Set each attribute to its winning rule's value, even if null. If no rule matches, parse it from the name."""
    classified = classify_by_rules(
        dimension.select("instrument_name").distinct(), rules
    )
    classified = classified.withColumnsRenamed(
        {name: f"ruled_{name}" for name in ATTRIBUTES}
    )
    parsed = with_name_attributes(dimension)
    resolved = {
        name: when(col(f"{name}_rule_id").isNull(), col(name)).otherwise(
            col(f"ruled_{name}")
        )
        for name in ATTRIBUTES
    }
    return (
        null_safe_join(parsed, classified, ["instrument_name"])
        .withColumns(resolved)
        .select(*parsed.columns)
    )


def compute_rule_coverage(staging: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the names each rule matches and wins, and label the rule 'active', 'unused' or 'shadowed'."""
    attribute_window = Window.partitionBy("instrument_name", "target_attribute")
    is_winner = col("wins")
    counts = (
        match_rules(count_trades_by_name(staging), rules)
        .withColumn(
            "wins",
            col("rule_id") == F.min("precedence").over(attribute_window)["rule_id"],
        )
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("names_matched"),
            count_if(is_winner).alias("names_won"),
            F.sum(when(is_winner, col("trade_count"))).alias("trades_won"),
        )
    )
    status = (
        when(col("names_matched") == 0, "unused")
        .when(col("names_won") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        rules.select("rule_id")
        .join(counts, "rule_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def get_unclassified_backlog(
    staging: DataFrame, rules: DataFrame, size: int = 100
) -> DataFrame:
    """Return the most traded names with no rule-assigned asset, and their cumulative share of unclassified trades."""
    names = (
        filter_trades(staging, "instrument_name")
        .groupBy("instrument_name")
        .agg(
            F.count("*").alias("trade_count"),
            count_distinct("account").alias("account_count"),
            F.max("transaction_date").alias("last_trade_date"),
        )
    )
    asset_rules = rules.filter(col("target_attribute") == "asset")
    unclassified = materialize(
        classify_by_rules(names, asset_rules)
        .filter(col("asset").isNull())
        .select(*names.columns)
    )
    sort_order = [desc("trade_count"), asc("instrument_name")]
    window = Window.orderBy(*sort_order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        unclassified.orderBy(*sort_order)
        .limit(size)
        .select(
            row_number().over(window).alias("backlog_rank"),
            *names.columns,
            (
                F.sum("trade_count").over(window)
                / unclassified.agg(F.sum("trade_count")).scalar()
            ).alias("cumulative_share"),
        )
    )


def _fuzzy_match_assets(spellings: DataFrame, asset_rules: DataFrame) -> DataFrame:
    """Map each ``asset`` to ``known_asset``, the alphabetically first rule-assigned value within edit distance 1."""
    known_assets = (
        asset_rules.select(col("assigned_value").alias("known_asset"))
        .dropna()
        .distinct()
    )
    candidates = with_deletion_variants(spellings).join(
        with_deletion_variants(known_assets), "variant"
    )
    candidates = candidates.filter(levenshtein("asset", "known_asset", 1) >= 0)
    return candidates.groupBy("asset").agg(F.min("known_asset").alias("known_asset"))


def suggest_rules(staging: DataFrame, rules: DataFrame) -> DataFrame:
    """Suggest one rule for each asset parsed from certificate names that match no existing asset rule.

    A spelling within edit distance 1 of a known asset maps to that asset; any other is flagged ``is_new_asset``.
    The counts cover all names that match the pattern and have no asset rule yet, which are the names the rule would
    classify if it were applied last.
    """
    asset = col("asset")
    asset_rules = rules.filter(col("target_attribute") == "asset")
    # Materialize first, or predicate pushdown would move the filters below the aggregation and parse every trade.
    names = materialize(classify_by_pattern(staging))
    matched = match_rules(names.select("instrument_name"), asset_rules)
    unmatched = materialize(names.join(matched, "instrument_name", "left_anti"))
    spellings = unmatched.filter(
        col("direction").isNotNull()
        & upper("instrument_name").contains(concat(lit(" "), asset, lit(" ")))
        & ~asset.rlike("[%_]")
    )
    spellings = spellings.select(asset).distinct()
    suggested = spellings.join(
        _fuzzy_match_assets(spellings, asset_rules), "asset", "left"
    ).select(
        monotonically_increasing_id().alias("rule_id"),
        lit(None).cast("int").alias("rule_priority"),
        lit("asset").alias("target_attribute"),
        concat(lit("% "), asset, lit(" %")).alias("name_pattern"),
        coalesce("known_asset", asset).alias("assigned_value"),
        col("known_asset").isNull().alias("is_new_asset"),
    )
    suggested = materialize(suggested)
    counts = (
        match_rules(unmatched.select("instrument_name", "trade_count"), suggested)
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("name_count"),
            F.sum("trade_count").alias("trade_count"),
            F.min("instrument_name").alias("example_name"),
        )
    )
    return suggested.join(counts, "rule_id").drop("rule_id", "rule_priority")
