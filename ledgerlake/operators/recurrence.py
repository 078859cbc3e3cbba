"""The first-order linear recurrence ``x = factor * previous x + term`` over ordered groups.

No built-in window function computes this, and the closed form using cumulative products underflows on long groups.
However, each step is an affine map, and affine maps compose. Each segment of a hot group is therefore reduced
independently to ``x = scale * start + shift``, and the segments are then chained using the same recurrence.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, max_by, row_number, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlake.operators.ordered import SEGMENT, OrderedGroups
from ledgerlake.scratch import materialize


def _with_prefix_composition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], factor: str, term: str
) -> DataFrame:
    """Add ``_scale`` and ``_shift``: the composed affine map of all preceding rows with the same ``keys``."""

    def compute_prefix_scan(batches):
        carry_scale, carry_shift = 1.0, 0.0
        for batch in (batch for batch in batches if batch.num_rows):
            is_group_start, factors, terms = (
                np.asarray(batch.column(column)) for column in ("_first", factor, term)
            )
            scale = np.where(is_group_start, 1.0, np.append(carry_scale, factors[:-1]))
            shift = np.where(is_group_start, 0.0, np.append(carry_shift, terms[:-1]))
            indices = np.arange(batch.num_rows)
            position_in_group = indices - np.maximum.accumulate(
                np.where(is_group_start, indices, 0)
            )
            # Hillis-Steele scan: each pass doubles the number of preceding steps composed into a row.
            stride = 1
            while (active := indices[position_in_group >= stride]).size:
                shift[active] += scale[active] * shift[active - stride]
                scale[active] *= scale[active - stride]
                stride *= 2
            carry_scale = factors[-1] * scale[-1]
            carry_shift = factors[-1] * shift[-1] + terms[-1]
            yield batch.append_column("_scale", pa.array(scale)).append_column(
                "_shift", pa.array(shift)
            )

    is_first = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    sorted_df = df.withColumn("_first", is_first).sortWithinPartitions(*keys, *order_by)
    new_fields = [
        StructField("_scale", DoubleType()),
        StructField("_shift", DoubleType()),
    ]
    return sorted_df.mapInArrow(
        compute_prefix_scan, StructType(sorted_df.schema.fields + new_fields)
    )


def with_previous_value(
    groups: OrderedGroups, factor: str, term: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the value of x before each row, which is 0 on a group's first row."""
    segment_keys = [*groups.keys, SEGMENT]
    scale = col("_scale")
    shift = col("_shift")
    composed = _with_prefix_composition(
        groups.segmented, segment_keys, groups.order, factor, term
    )
    if not groups.is_split:
        return composed.select(*groups.rows.columns, shift.alias(output_col))

    composed = materialize(composed)
    inclusive_prefix = struct(
        (col(factor) * scale).alias("factor"),
        (col(factor) * shift + col(term)).alias("term"),
    )
    segment_steps = (
        composed.filter(col(SEGMENT) > 0)
        .groupBy(*segment_keys)
        .agg(max_by(inclusive_prefix, struct(*groups.order)).alias("step"))
        .select(*segment_keys, "step.*")
    )
    chained = _with_prefix_composition(
        segment_steps, groups.keys, [SEGMENT], "factor", "term"
    )
    previous = scale * coalesce("_start", lit(0.0)) + shift
    return groups.carry(composed, chained, {"_start": shift}).select(
        *groups.rows.columns, previous.alias(output_col)
    )
