"""Score bookings for anomalies, so that export errors are reviewed before they reach a report.

Each signal is a robust z-score against the booking's peer group, and the anomaly score is the largest signal.
Quartiles are used because the outliers being detected would distort a mean. They are computed on logarithms rounded
to two decimals, which keeps the cardinality per group low regardless of the number of bookings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    log10,
    nullifzero,
    percentile,
    signum,
    struct,
    when,
    zeroifnull,
)

from ledgerlake.functions.bookings import is_trade, abs_quantity
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.scratch import materialize

ANOMALY_THRESHOLD = 5.0

# The global baseline has the same weight as this many of an account's own bookings.
_GLOBAL_PRIOR_WEIGHT = 8
_IQR_PER_STDDEV = 1.349
# A sign is anomalous only if it is rare for the transaction type, in which case it gets a fixed z-score.
_RARE_SIGN_SHARE = 0.05
_RARE_SIGN_SCORE = 6.0
# Lower bounds in log10 units. Without them, a small deviation from near-identical peers would get an unbounded score.
_MIN_SIZE_SPREAD = 0.35
_MIN_MISMATCH_SPREAD = 0.05

_TYPE_CURRENCY_KEYS = ["transaction_type", "transaction_currency"]
_CURRENCY_COLUMNS = ["transaction_currency", "instrument_currency"]
_SIZE_COLUMNS = ["amount_size", "fee_size"]
_SIGN_COLUMNS = ["amount_sign", "quantity_sign"]


def _log_magnitude(value: Column) -> Column:
    """Return the rounded log10 of the absolute value, treating 0 as 0.001 so that it shows up as an outlier."""
    return when(
        value.isNotNull(),
        F.round(log10(greatest(F.abs(value.cast("double")), lit(0.001))), 2),
    )


def _with_measures(staging: DataFrame) -> DataFrame:
    amount_before_fee = col("amount") + coalesce("fee", lit(0))
    mismatch = F.round(
        _log_magnitude(amount_before_fee)
        - _log_magnitude(abs_quantity() * col("price")),
        2,
    )
    is_comparable = (
        is_trade()
        & col("quantity").isNotNull()
        & concat(*_CURRENCY_COLUMNS).isNotNull()
    )
    return staging.withColumns(
        {
            "amount_size": _log_magnitude(col("amount")),
            "fee_size": _log_magnitude(nullifzero("fee")),
            "amount_mismatch": when(is_comparable, mismatch),
            "amount_sign": signum(nullifzero("amount")),
            "quantity_sign": signum(nullifzero("quantity")),
        }
    )


def _quartiles(measure: str, suffix: str) -> Column:
    return percentile(measure, [0.25, 0.5, 0.75]).alias(f"{measure}_{suffix}")


def _blended_quartiles(measure: str) -> Column:
    """Shrink the account's quartiles towards the global ones, with less shrinkage the more bookings it has."""
    weight = col(f"{measure}_peers") / (col(f"{measure}_peers") + _GLOBAL_PRIOR_WEIGHT)
    account_quartiles = col(f"{measure}_own")
    global_quartiles = col(f"{measure}_common")
    return array(
        *(
            weight * account_quartiles[i] + (1 - weight) * global_quartiles[i]
            for i in range(3)
        )
    )


def _with_baselines(bookings: DataFrame) -> DataFrame:
    """Add per-account (``_own``) and global (``_common``) baseline statistics to each booking.

    Bookings can be heavily skewed towards one type or currency. The global baselines are materialized first, so
    that Spark sees they are small enough to broadcast and does not shuffle the bookings by those keys.
    """
    account_baselines = bookings.groupBy("account", *_TYPE_CURRENCY_KEYS).agg(
        *(_quartiles(size, "own") for size in _SIZE_COLUMNS),
        *(count(size).alias(f"{size}_peers") for size in _SIZE_COLUMNS),
    )
    enriched = null_safe_join(
        bookings, account_baselines, ["account", *_TYPE_CURRENCY_KEYS]
    )
    global_baseline_specs = (
        (_TYPE_CURRENCY_KEYS, [_quartiles(size, "common") for size in _SIZE_COLUMNS]),
        (_CURRENCY_COLUMNS, [_quartiles("amount_mismatch", "common")]),
        (
            ["transaction_type"],
            [avg(sign).alias(f"{sign}_common") for sign in _SIGN_COLUMNS],
        ),
    )
    for group_keys, aggregations in global_baseline_specs:
        enriched = null_safe_join(
            enriched,
            materialize(bookings.groupBy(*group_keys).agg(*aggregations)),
            group_keys,
        )
    return enriched


def _robust_z_score(measure: str, quartiles: Column, min_spread: float) -> Column:
    spread = greatest((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(min_spread))
    return F.abs(col(measure) - quartiles[1]) / spread


def _anomaly_signals() -> dict[str, Column]:
    size_scores = {
        size: _robust_z_score(size, _blended_quartiles(size), _MIN_SIZE_SPREAD)
        for size in _SIZE_COLUMNS
    }
    mismatch_score = _robust_z_score(
        "amount_mismatch", col("amount_mismatch_common"), _MIN_MISMATCH_SPREAD
    )
    same_sign_shares = {
        sign: (1 + col(sign) * col(f"{sign}_common")) / 2 for sign in _SIGN_COLUMNS
    }
    sign_scores = {
        sign: when(share <= _RARE_SIGN_SHARE, _RARE_SIGN_SCORE)
        for sign, share in same_sign_shares.items()
    }
    return size_scores | {"amount_mismatch": mismatch_score} | sign_scores


def score_bookings(staging: DataFrame) -> DataFrame:
    """Return each booking's anomaly ``score``, its top signal as ``reason``, and whether it ``is_flagged`` for review.

    - 'amount_size' and 'fee_size': magnitude compared with the account's ``peer_count`` bookings of the same type
      and currency, blended with the global baseline.
    - 'amount_mismatch': ratio of amount to quantity times price, compared with the currency pair's baseline.
    - 'amount_sign' and 'quantity_sign': a sign that is rare for the transaction type.
    """
    named_scores = [
        struct(zeroifnull(score).alias("score"), lit(name).alias("reason"))
        for name, score in _anomaly_signals().items()
    ]
    scored = _with_baselines(_with_measures(staging)).withColumn(
        "strongest", greatest(*named_scores)
    )
    score = col("strongest.score")
    return scored.select(
        "stg_transaction_id",
        "account",
        "transaction_date",
        "transaction_type",
        "amount",
        col("amount_size_peers").alias("peer_count"),
        score.alias("score"),
        when(score > 0, col("strongest.reason")).alias("reason"),
        (score >= ANOMALY_THRESHOLD).alias("is_flagged"),
    )
