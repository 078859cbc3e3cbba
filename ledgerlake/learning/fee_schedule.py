"""Fit each account's fee schedule, ``max(minimum_fee, fee_rate * value)``, by least absolute deviations.

A large account's trades do not fit in one task, so trades are binned by value and fee into weighted cells, and the
parameters are fitted to the cells. A cell's error equals that of its trades unless the fitted curve crosses it, and
is lower if it does. The error on the cells is therefore a lower bound on the optimal error on the trades. While a gap
remains, the cells are split along the curve and refitted. This is the "aggregate and iteratively disaggregate" method
of Park and Klabjan (2016).
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    lit,
    log1p,
    pandas_udf,
    sort_array,
    struct,
)

from ledgerlake.functions.bookings import filter_trades
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.scratch import materialize

_SCHEDULE_KEYS = ["account", "transaction_currency"]

# Initial bins are 2% wide in both value and fee, so the range of the money type bounds the number of cells.
_BIN_WIDTH = 0.02
# A fit has converged when its error is within these tolerances of the lower bound.
_RELATIVE_GAP = 0.01
_ABSOLUTE_GAP = 0.002
_ELEMENTS_PER_STEP = 1 << 20


def _best_fee_params(cells: Column) -> Column:
    """Return the fee parameters that minimise the weighted absolute error on an account's cells, and that error.

    For a given knot (the trade value at which the rate starts to apply), the optimal minimum fee is a median of the
    fees below it and the optimal rate is a weighted median of the fee-to-value ratios above it. Either the two
    segments intersect in that knot's interval, or the optimal knot lies on one of the interval's endpoints. Both
    kinds of candidate are evaluated for every knot.
    """

    def weighted_medians(values, weights):
        values, weights = np.broadcast_arrays(values, weights)
        order = np.argsort(values, axis=1)
        cum_weights = np.cumsum(np.take_along_axis(weights, order, axis=1), axis=1)
        median_idx = np.take_along_axis(
            order,
            np.argmax(cum_weights * 2 >= cum_weights[:, -1:], axis=1, keepdims=True),
            axis=1,
        )
        return np.where(
            cum_weights[:, -1:] > 0, np.take_along_axis(values, median_idx, axis=1), 0.0
        )

    def fit(band, value, fee, weight):
        knots = np.append(0.0, value[np.append(band[1:] != band[:-1], True)])
        best = (np.inf, 0.0, 0.0)
        num_chunks = min(len(knots), 1 + len(knots) * len(value) // _ELEMENTS_PER_STEP)
        for knot_chunk in np.array_split(knots[:, None], num_chunks):
            is_below = value <= knot_chunk
            billed_value = np.maximum(value, knot_chunk)
            knot_rate = weighted_medians(
                fee / np.maximum(billed_value, 1e-9), weight * billed_value
            )
            minimum_fee = np.vstack(
                [weighted_medians(fee, weight * is_below), knot_rate * knot_chunk]
            )
            rate = np.vstack(
                [
                    weighted_medians(
                        fee / np.maximum(value, 1e-9), weight * value * ~is_below
                    ),
                    knot_rate,
                ]
            )
            error = (
                np.abs(np.maximum(minimum_fee, rate * value) - fee)
                @ weight
                / weight.sum()
            )
            best_idx = np.argmin(error)
            best = min(
                best, (error[best_idx], minimum_fee[best_idx, 0], rate[best_idx, 0])
            )
        return best

    @pandas_udf("cell_error double, minimum_fee double, fee_rate double")
    def fit_batch(
        bands: pd.Series, values: pd.Series, fees: pd.Series, weights: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit, bands, values, fees, weights),
            columns=["cell_error", "minimum_fee", "fee_rate"],
        )

    return fit_batch(cells["band"], cells["value"], cells["fee"], cells["weight"])


def _with_residuals(trades: DataFrame, fee_params: DataFrame) -> DataFrame:
    residual = greatest("minimum_fee", col("fee_rate") * col("value")) - col("fee")
    return null_safe_join(trades, fee_params, _SCHEDULE_KEYS, "inner").withColumn(
        "residual", residual
    )


def _fit_fee_params(trades: DataFrame) -> DataFrame:
    """Fit fee parameters per account and currency, and return them with their cell-level and trade-level errors."""
    cells = trades.groupBy(*_SCHEDULE_KEYS, "band", "level", "sides").agg(
        avg("value").alias("value"),
        avg("fee").alias("fee"),
        count("*").cast("double").alias("weight"),
    )
    # The solver is expensive for its input size, so set the partition count to stop AQE from coalescing partitions.
    grouped = cells.repartition(
        trades.sparkSession.sparkContext.defaultParallelism, *_SCHEDULE_KEYS
    ).groupBy(*_SCHEDULE_KEYS)
    sorted_cells = sort_array(collect_list(struct("band", "value", "fee", "weight")))
    fee_params = (
        grouped.agg(sorted_cells.alias("cells"))
        .select(*_SCHEDULE_KEYS, _best_fee_params(col("cells")).alias("terms"))
        .select(*_SCHEDULE_KEYS, "terms.*")
    )
    scored = _with_residuals(trades, fee_params).groupBy(*fee_params.columns)
    return materialize(
        scored.agg(
            count("*").alias("trade_count"), avg(F.abs("residual")).alias("mean_error")
        )
    )


def estimate_fee_schedules(staging: DataFrame, min_trades: int = 10) -> DataFrame:
    """Estimate minimum fee, rate and mean absolute error per account and currency with enough fee-paying trades."""
    fee_trades = (
        filter_trades(staging, "account", "amount")
        .where(col("fee") > 0)
        .select(
            *_SCHEDULE_KEYS,
            F.abs(col("amount") + col("fee")).cast("double").alias("value"),
            col("fee").cast("double")
        )
    )
    eligible_groups = (
        fee_trades.groupBy(*_SCHEDULE_KEYS).count().where(col("count") >= min_trades)
    )

    def bin_index(column: str) -> Column:
        return floor(log1p(column) / _BIN_WIDTH)

    binned_trades = null_safe_join(
        fee_trades, eligible_groups, _SCHEDULE_KEYS, "inner"
    ).select(
        *fee_trades.columns,
        bin_index("value").alias("band"),
        bin_index("fee").alias("level"),
        lit("").alias("sides")
    )
    has_converged = (
        col("mean_error") <= col("cell_error") * (1 + _RELATIVE_GAP) + _ABSOLUTE_GAP
    )
    split_key = concat(
        (col("residual") > 0).cast("int"),
        (col("fee_rate") * col("value") > col("minimum_fee")).cast("int"),
    )
    results = []
    while True:
        fits = _fit_fee_params(binned_trades)
        results.append(
            fits.where(has_converged).select(
                *_SCHEDULE_KEYS, "trade_count", "minimum_fee", "fee_rate", "mean_error"
            )
        )
        if fits.where(~has_converged).isEmpty():
            return reduce(DataFrame.union, results)
        binned_trades = materialize(
            _with_residuals(binned_trades, fits.where(~has_converged))
            .withColumn("sides", concat("sides", split_key))
            .select(*binned_trades.columns)
        )
