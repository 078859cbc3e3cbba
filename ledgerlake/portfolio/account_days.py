"""Expand account changes into daily metrics per account.

Account days far outnumber bookings, so only the changes are shuffled. Daily rows are generated within each account's
partition and reach the output without another shuffle or sort.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ledgerlake.functions.bookings import MONEY_TYPE

VALUE_TYPE = "decimal(30,4)"
# Prices are encoded as fixed-point integers, in ticks of 0.0001 SEK.
TICKS_PER_SEK = 10_000

METRIC_TYPES = {
    "cash_value": MONEY_TYPE,
    "holdings_value": VALUE_TYPE,
    "moved_in": VALUE_TYPE,
    "moved_out": VALUE_TYPE,
    "unvalued_trades": "bigint",
}
_DAYS_PER_BATCH = 50_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rebatch_by_account(
    batches: Iterable[pa.RecordBatch], max_accounts: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by account into batches of at most ``max_accounts`` accounts, never splitting an account."""
    remainder = []
    for batch in (batch for batch in batches if batch.num_rows):
        combined = pa.concat_batches([*remainder, batch])
        account_offsets = [
            0,
            *pc.run_end_encode(combined["account"]).run_ends.to_pylist()[:-1],
        ]
        boundaries = [*account_offsets[:-1:max_accounts], account_offsets[-1]]
        yield from (
            combined[start:end] for start, end in zip(boundaries, boundaries[1:])
        )
        remainder = [combined[account_offsets[-1] :]]
    yield from remainder


def _sum_decimals_by_index(
    values: pa.Array, indices: np.ndarray, size: int
) -> np.ndarray:
    """Sum decimals by output index. Totals are four rows of 32-bit limbs because amounts can overflow 64 bits."""
    limbs = np.frombuffer(values.buffers()[1], np.uint32).reshape(-1, 4)[
        values.offset :
    ][: len(values)]
    totals = np.zeros((4, size), np.int64)
    for total, limb in zip(totals, limbs.T):
        np.add.at(total, indices, limb.astype(np.int64))
    return totals


def _to_decimal_array(totals: np.ndarray, dtype: pa.DataType) -> pa.Array:
    for low_limb, high_limb in zip(totals, totals[1:]):
        high_limb += low_limb >> 32
    return pa.Array.from_buffers(
        dtype,
        totals.shape[1],
        [None, pa.py_buffer(totals.T.astype(np.uint32, order="C"))],
    )


def _compute_daily_metrics(
    batch: pa.RecordBatch, market_days: np.ndarray
) -> pa.RecordBatch:
    """Compute daily metrics for a batch of account changes.

    Each composite key packs the account index into its high 32 bits and the day, offset by 2**31, into its low 32 bits.
    """
    accounts = batch["account"].dictionary_encode()
    base_keys = (np.arange(len(accounts.dictionary)) << 32) + (1 << 31)
    row_base_keys = base_keys[accounts.indices.to_numpy()]
    change_keys = row_base_keys + batch["day"].view(pa.int32()).to_numpy()
    booking_keys = np.unique(change_keys)
    market_keys = base_keys[:, None] + market_days
    first_keys = booking_keys[np.searchsorted(booking_keys >> 32, base_keys >> 32)]
    keys = np.sort(
        np.append(booking_keys, market_keys[market_keys > first_keys[:, None]]),
        kind="stable",
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    account_idx = keys >> 32
    output_idx = np.searchsorted(keys, change_keys)
    account_offsets = np.searchsorted(keys, first_keys)

    totals = {
        name: _sum_decimals_by_index(batch[name], output_idx, keys.size)
        for name in METRIC_TYPES
        if name != "unvalued_trades"
    }
    parent_idx = np.repeat(
        np.arange(batch.num_rows),
        batch["ticks"].value_lengths().fill_null(0).to_numpy(),
    )
    is_same_row = np.diff(parent_idx) == 0
    parent_idx = parent_idx[1:][is_same_row]
    tick_deltas = np.diff(batch["ticks"].flatten().to_numpy())[is_same_row]
    price_deltas = (
        pa.array(tick_deltas).cast(pa.decimal128(19)).view(pa.decimal128(18, 4))
    )
    gains = pc.multiply(
        batch["units"].cast(pa.decimal128(19)).take(parent_idx), price_deltas
    )
    quote_keys = (
        row_base_keys[parent_idx]
        + batch["quote_days"].flatten().view(pa.int32()).to_numpy()
    )
    totals["holdings_value"] += _sum_decimals_by_index(
        gains, np.searchsorted(keys, quote_keys), keys.size
    )
    for balance in (totals["cash_value"], totals["holdings_value"]):
        # Reset the cumulative sum at each account boundary by subtracting the previous account's total.
        balance[:, account_offsets[1:]] -= np.add.reduceat(
            balance, account_offsets, axis=1
        )[:, :-1]
        np.cumsum(balance, axis=1, out=balance)

    unvalued_counts = np.bincount(
        output_idx, batch["unvalued_trades"].to_numpy(), keys.size
    ).astype(np.int64)
    return pa.record_batch(
        {
            "account": accounts.dictionary.take(account_idx),
            "value_date": pa.array(
                (keys - base_keys[account_idx]).astype(np.int32)
            ).view(pa.date32()),
            **{
                name: _to_decimal_array(total, batch[name].type)
                for name, total in totals.items()
            },
            "unvalued_trades": unvalued_counts,
        }
    )


def build_account_days(
    changes_df: DataFrame, market_days: Sequence[date], num_partitions: int
) -> DataFrame:
    """Return the ``METRIC_TYPES`` columns per account for each day with changes and each market day after its first change.

    Cash and holdings are running totals; the other metrics are daily totals. A change may also record ``units`` held
    over the later market days ``quote_days``; ``ticks`` then lists the starting price followed by each day's price.
    """
    market_epoch_days = np.array(sorted(market_days), "datetime64[D]").astype(np.int64)

    def expand_to_daily_rows(batches):
        for batch in _rebatch_by_account(
            batches, _DAYS_PER_BATCH // (market_epoch_days.size + 1) + 1
        ):
            yield _compute_daily_metrics(batch, market_epoch_days)

    metric_exprs = (
        f"CAST(zeroifnull({name}) AS {dtype}) AS {name}"
        for name, dtype in METRIC_TYPES.items()
    )
    filled_df = changes_df.selectExpr(
        "account", "day", *metric_exprs, "units", "quote_days", "ticks"
    )
    metric_schema = ", ".join(f"{name} {dtype}" for name, dtype in METRIC_TYPES.items())
    sorted_df = filled_df.repartition(num_partitions, "account").sortWithinPartitions(
        "account"
    )
    return sorted_df.mapInArrow(
        expand_to_daily_rows, f"account string, value_date date, {metric_schema}"
    )
