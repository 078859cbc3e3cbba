"""Incremental silver load: staging, the instrument dimension and both fact tables, committed atomically.

IDs increase monotonically, so each successful load stores the maximum processed IDs as watermarks and the next load
reads only rows above them. History is not rescanned, so cost depends only on the new rows and the dimension size.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerlake.instruments.classification import with_rule_attributes
from ledgerlake.operators.numbering import with_row_number_in_partition_order
from ledgerlake.plans.bronze import APPENDED_THROUGH
from ledgerlake.schema import (
    BRONZE,
    DIM_INSTRUMENT,
    FACT_CASH,
    FACT_TRADES,
    REJECTS,
    RULES,
    STAGING,
    Table,
)
from ledgerlake.scratch import materialize
from ledgerlake.session import settings
from ledgerlake.silver import dimensions, facts, staging
from ledgerlake.warehouse.store import Transaction, Version, Warehouse, infer_table

log = logging.getLogger(__name__)

CHECKED_THROUGH = "silver.checked_through_raw_id"
LOADED_THROUGH = "silver.loaded_through_staging_id"
_IS_UNFINISHED = "silver.is_unfinished"
_FOLLOWS_RULES = "silver.dimension_follows_rules"
_INSTRUMENT_OBSERVATIONS = "state.instrument_sightings"

# Facts far outnumber instruments and years, so avoid sorting by either: use a shuffled hash join for the instrument
# lookup and one concurrent file writer per year. Above these thresholds Spark falls back to sorting.
_FACT_WRITE_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def get_unprocessed_rows(
    version: Version, bronze_df: DataFrame, watermark: int | None = None
) -> DataFrame:
    """Return bronze rows that are neither staged nor rejected. All input IDs must exceed ``watermark``, if given."""
    pending_df = staging.get_unstaged_rows(
        bronze_df, version.read_above(STAGING, "bronze_raw_id", watermark)
    )
    return pending_df.join(
        version.read_above(REJECTS, "raw_id", watermark).select("raw_id"),
        "raw_id",
        "left_anti",
    )


def stage_rows(
    changes: Transaction, bronze_df: DataFrame, watermark: int | None = None
) -> None:
    """Append the valid new rows of ``bronze_df`` to staging and quarantine the invalid ones."""
    max_id = changes.highest(STAGING, "stg_transaction_id")
    is_rejected = col("is_rejected")
    parsed_df = staging.parse_bronze_rows(
        get_unprocessed_rows(changes, bronze_df, watermark)
    )
    sorted_df = parsed_df.sortWithinPartitions(
        when(~is_rejected, col("bronze_raw_id")).asc_nulls_last()
    )
    numbered_df = with_row_number_in_partition_order(
        sorted_df, "stg_transaction_id", max_id, ~is_rejected
    )
    changes.append(STAGING, numbered_df.filter(~is_rejected))
    changes.append(REJECTS, staging.extract_rejects(numbered_df.filter(is_rejected)))
    staging.validate_new_rows(changes.added(STAGING), max_id)


def quarantine_rows(changes: Transaction) -> None:
    """Record the validation errors of unprocessed bronze rows without staging the valid rows."""
    parsed_df = staging.parse_bronze_rows(
        get_unprocessed_rows(changes, changes.read(BRONZE))
    )
    # Materialize first, or the rejected-row filter would re-evaluate the cleaning expressions for each predicate.
    validation_df = materialize(
        parsed_df.select("bronze_raw_id", "source_file", "is_rejected", "raw_fields")
    )
    changes.append(REJECTS, staging.extract_rejects(validation_df))


def load_staging(changes: Transaction) -> None:
    watermark = changes.mark(CHECKED_THROUGH)
    stage_rows(changes, changes.read_above(BRONZE, "raw_id", watermark), watermark)


def _read_since_last_load(version: Version, table: Table) -> DataFrame:
    return version.read_above(table, "stg_transaction_id", version.mark(LOADED_THROUGH))


def build_merged_dimension(changes: Transaction) -> DataFrame:
    """Return the merged dimension. The latest observations are stored so that only new staging rows need to be read."""
    observations_df = dimensions.instrument_sightings(
        _read_since_last_load(changes, STAGING)
    )
    state_table = infer_table(_INSTRUMENT_OBSERVATIONS, observations_df)
    if changes.mark(LOADED_THROUGH) is not None:
        observations_df = dimensions.merge_observations(
            changes.read(state_table), observations_df
        )
    changes.replace(state_table, observations_df)
    max_id = changes.highest(DIM_INSTRUMENT, "instrument_id")
    return dimensions.merge_instruments(
        changes.read(DIM_INSTRUMENT), changes.read(state_table), max_id
    )


def load_dim_instrument(changes: Transaction) -> None:
    merged_df = build_merged_dimension(changes)
    use_rules = changes.mark(_FOLLOWS_RULES, False)
    changes.replace(
        DIM_INSTRUMENT,
        (
            with_rule_attributes(merged_df, changes.read(RULES))
            if use_rules
            else merged_df
        ),
    )


def reclassify_instruments(warehouse: Warehouse) -> None:
    """Derive dimension attributes from the stored rule table, now and in all later loads. IDs and facts are unchanged."""
    with warehouse.transaction() as changes:
        changes.set_mark(_FOLLOWS_RULES, True)
        changes.replace(
            DIM_INSTRUMENT,
            with_rule_attributes(changes.read(DIM_INSTRUMENT), changes.read(RULES)),
        )


def recompute_latest_observations(changes: Transaction, isins_df: DataFrame) -> None:
    """Recompute the latest observations for the given ISINs after some of their staging rows were deleted."""
    if changes.mark(LOADED_THROUGH) is not None:
        observations_df = dimensions.instrument_sightings(
            changes.read(STAGING).join(isins_df, "isin", "left_semi")
        )
        changes.delete(infer_table(_INSTRUMENT_OBSERVATIONS, observations_df), isins_df)
        changes.append(
            infer_table(_INSTRUMENT_OBSERVATIONS, observations_df), observations_df
        )


def build_fact_rows(
    version: Version, fact_table: Table, staging_df: DataFrame
) -> DataFrame:
    """Build the rows for ``fact_table`` from ``staging_df``, looking up instrument IDs in the current dimension."""
    build_facts = facts.trade_facts if fact_table == FACT_TRADES else facts.cash_facts
    return facts.with_instrument_id(
        build_facts(staging_df), version.read(DIM_INSTRUMENT)
    )


def append_facts(changes: Transaction, fact_table: Table, staging_df: DataFrame) -> int:
    """Append facts for rows staged since the last successful load, skipping those already in ``fact_table``."""
    existing_ids_df = _read_since_last_load(changes, fact_table).select(
        "stg_transaction_id"
    )
    new_df = build_fact_rows(
        changes,
        fact_table,
        staging_df.join(existing_ids_df, "stg_transaction_id", "left_anti"),
    )
    with settings(changes.spark, _FACT_WRITE_SETTINGS):
        return changes.append(fact_table, new_df)


def load_fact_trades(changes: Transaction) -> None:
    append_facts(changes, FACT_TRADES, _read_since_last_load(changes, STAGING))


def load_fact_cash_movements(changes: Transaction) -> None:
    append_facts(changes, FACT_CASH, _read_since_last_load(changes, STAGING))


STEPS = (load_staging, load_dim_instrument, load_fact_trades, load_fact_cash_movements)


def load_silver(
    warehouse: Warehouse, steps: tuple[Callable[[Transaction], None], ...] = STEPS
) -> None:
    """Run the steps in order and commit their tables atomically. A failed load remains due for the next run."""
    with warehouse.transaction() as intent_txn:
        intent_txn.set_mark(_IS_UNFINISHED, True)
    try:
        with warehouse.transaction() as changes:
            for step in steps:
                log.info("Silver step: %s", step.__name__)
                step(changes)
            if changes.parts(BRONZE):
                changes.set_mark(CHECKED_THROUGH, changes.highest(BRONZE, "raw_id"))
            changes.set_mark(
                LOADED_THROUGH, changes.highest(STAGING, "stg_transaction_id")
            )
            changes.set_mark(_IS_UNFINISHED, False)
    except Exception as error:
        log.error("The silver load failed and nothing of it was published: %s", error)
        raise


def is_load_due(version: Version) -> bool:
    """Return whether a bronze load has appended unprocessed rows or the last silver load did not finish."""
    bronze_watermark = version.mark(APPENDED_THROUGH)
    silver_watermark = version.mark(CHECKED_THROUGH)
    has_new_rows = bronze_watermark is not None and (
        silver_watermark is None or bronze_watermark > silver_watermark
    )
    return has_new_rows or version.mark(_IS_UNFINISHED, False)


def load_silver_if_due(warehouse: Warehouse) -> bool:
    """Run the silver load if it is due and return whether it ran."""
    if not is_load_due(warehouse.latest()):
        log.info("Nothing new in bronze; silver is left as it is")
        return False
    load_silver(warehouse)
    return True


def link_late_instruments(warehouse: Warehouse) -> None:
    """Backfill ``instrument_id`` on facts that were loaded before their ISIN was added to the dimension.

    Only files containing such facts are rewritten. Existing instrument IDs are never changed.
    """
    with warehouse.transaction() as changes:
        dimension_df = changes.read(DIM_INSTRUMENT)
        find_linkable, relink = (
            partial(func, dimension=dimension_df)
            for func in (facts.linkable, facts.relinked)
        )
        for fact_table in (FACT_TRADES, FACT_CASH):
            changes.rewrite(fact_table, find_linkable, relink)
