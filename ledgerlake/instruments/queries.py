"""Instrument classification and entity resolution queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.instruments import classification, identity
from ledgerlake.sources.snapshot import Snapshot


def classify_instrument_names(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the asset, direction and issuer of each traded name from its naming pattern."""
    return classification.classify_by_pattern(Snapshot(spark, folder).staging)


def classify_instruments_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Assign an asset, direction and issuer to each traded name using the rule table."""
    snapshot = Snapshot(spark, folder)
    return classification.classify_by_rules(
        classification.count_trades_by_name(snapshot.staging).drop("trade_count"),
        snapshot.rules,
    )


def rule_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many names each rule matches, and how many names and trades it wins."""
    snapshot = Snapshot(spark, folder)
    return classification.compute_rule_coverage(snapshot.staging, snapshot.rules)


def unclassified_instrument_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most traded names with no rule-assigned asset."""
    snapshot = Snapshot(spark, folder)
    return classification.get_unclassified_backlog(snapshot.staging, snapshot.rules)


def suggest_naming_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest asset rules for unmatched certificates, with counts of the names and trades each would classify."""
    snapshot = Snapshot(spark, folder)
    return classification.suggest_rules(snapshot.staging, snapshot.rules)


def instrument_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return each instrument's name history."""
    snapshot = Snapshot(spark, folder)
    return snapshot.results.store(
        "silver.instrument_name_history", identity.build_name_history(snapshot.staging)
    )


def resolve_missing_isin(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest an instrument for each name traded without an ISIN."""
    snapshot = Snapshot(spark, folder)
    return identity.suggest_instruments(snapshot.staging, snapshot.instruments)


def instrument_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group ISINs that are connected by shared names."""
    return identity.build_identity_groups(Snapshot(spark, folder).staging)
