"""Format conversations with any template and locate each turn in the output, treating the template as a black box.

The template renders successively longer prefixes of the conversation. The text appended at each step is the span of
the new turn. Rendering the same prefix with two different placeholders for that turn's text locates the text within
the span. If an output does not start with the previous output, the template *rewrites history*, for example by moving
the system prompt or dropping earlier reasoning. Such conversations are flagged, and their texts are located using
placeholders in the final output instead.

To bound task memory, conversations with more than ``part_turns`` turns are rendered in parts, each with the preceding
``context_turns`` turns as context. Concatenating the parts reproduces the full output for any template that preserves
history and looks back no more than ``context_turns`` turns.
"""

from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.llm.batches import group_bounds, rebatch_by_group
from ledgerlake.llm.chat_templates import Template, Turn, render_instructions
from ledgerlake.llm.documents import sanitise_text
from ledgerlake.operators.joins import null_safe_join
from ledgerlake.operators.numbering import with_row_number
from ledgerlake.scratch import materialize

_PART_KEYS = ["conv_id", "part"]
_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]
_SPAN_FIELDS = dict.fromkeys(["start", "end"], pa.int64())
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "turn_spans": pa.list_(pa.struct({"role": pa.string()} | _SPAN_FIELDS)),
        "loss_spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "rewrites_history": pa.bool_(),
    }
)


def _common_length(left: str, right: str) -> int:
    return bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda i: left[: i + 1] != right[: i + 1],
    )


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str, offset: int
) -> tuple[int, int]:
    """Locate the text of ``turns[index]`` in ``output``, the rendering of ``turns``, searching from ``offset``."""
    before = turns[:index]
    role = turns[index][0]
    after = turns[index + 1 :]
    output_a, output_b = (
        template([*before, (role, placeholder), *after])[offset:]
        for placeholder in "ab"
    )
    if output_a == output_b:
        return offset, offset
    start = offset + _common_length(output_a, output_b)
    end = len(output) - _common_length(output_a[::-1], output_b[::-1])
    return (start, end) if start <= end else (offset, offset)


def render_with_spans(
    template: Template,
    turns: Sequence[Turn],
    context_len: int,
    loss_roles: Collection[str],
) -> dict:
    """Render ``turns`` with turn and loss spans, excluding the output of the first ``context_len`` turns."""
    output = template(turns[:context_len]) if context_len else ""
    ends, text_spans, rewrites_history = [len(output)], [], False
    for i in range(context_len, len(turns)):
        prev_output, output = output, template(turns[: i + 1])
        if rewrites_history := not output.startswith(prev_output):
            break
        ends.append(len(output))
        text_spans.append(
            _find_text_span(template, turns[: i + 1], i, output, len(prev_output))
        )
    if rewrites_history:
        # Without stable prefixes, assume each turn ends where its text ends.
        output = template(turns)
        text_spans = [
            _find_text_span(template, turns, i, output, 0) for i in range(len(turns))
        ]
        ends = [
            max((end for _, end in text_spans[:i]), default=0)
            for i in range(context_len, len(turns))
        ]
        ends, text_spans = [*ends, len(output)], text_spans[context_len:]

    def to_relative_span(start: int, end: int) -> dict:
        return {"start": max(start - ends[0], 0), "end": max(end - ends[0], 0)}

    roles = [role for role, _ in turns[context_len:]]
    return {
        "text": output[ends[0] :],
        "turn_spans": [
            {"role": role} | to_relative_span(*bounds)
            for role, bounds in zip(roles, pairwise(ends))
        ],
        "loss_spans": [
            to_relative_span(*bounds)
            for role, bounds in zip(roles, text_spans)
            if role in loss_roles
        ],
        "rewrites_history": rewrites_history,
    }


def _format_parts(
    batches: Iterable[pa.RecordBatch], template: Template, loss_roles: Collection[str]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _PART_KEYS):
        columns = batch.to_pydict()
        turns = list(zip(columns["role"], columns["text"]))
        parts = [
            {key: columns[key][start] for key in _PART_KEYS}
            | render_with_spans(
                template,
                turns[start:end],
                sum(columns["is_context"][start:end]),
                loss_roles,
            )
            for start, end in pairwise(group_bounds(batch, _PART_KEYS))
        ]
        yield pa.RecordBatch.from_pylist(parts, _FORMATTED_SCHEMA)


def _split_into_parts(df: DataFrame, part_turns: int, context_turns: int) -> DataFrame:
    """Assign each turn to a ``part`` and replicate it into any later parts that need it as context."""
    numbered_df = with_row_number(df, ["conv_id", *_TURN_ORDER], "number")
    bounds_df = numbered_df.groupBy("conv_id").agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    first_part = expr(f"(number - first) div {part_turns}")
    last_part = expr(
        f"(least(number + {context_turns}, last) - first) div {part_turns}"
    )
    parts_df = null_safe_join(numbered_df, bounds_df, ["conv_id"]).withColumn(
        "part", explode(sequence(first_part, last_part))
    )
    return parts_df.select(
        *df.columns, "part", (col("part") > first_part).alias("is_context")
    )


def format_conversations(
    turns_df: DataFrame,
    template: Template = render_instructions,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 512,
    context_turns: int = 8,
) -> DataFrame:
    """Format turns into one row per conversation, or one row per ``part`` for very long conversations.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns ``conv_id``, 0-based
    ``part``, the formatted ``text``, ``turn_spans``, ``loss_spans`` covering the texts of ``loss_roles``,
    ``rewrites_history`` and ``is_whole``. Spans are end-exclusive code point offsets.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are ordered
    by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns, and texts are never
    truncated. Empty input yields an empty result.
    """
    df = turns_df.select(
        col("conv_id").cast("long"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(sanitise_text(name).alias(name) for name in ("role", "text")),
    )

    def apply_template(parts_df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_df = parts_df.sortWithinPartitions(*_PART_KEYS, *_TURN_ORDER).select(
            *_PART_KEYS, "role", "text", "is_context"
        )
        format_parts = partial(_format_parts, template=template, loss_roles=loss_roles)
        return sorted_df.mapInArrow(
            format_parts, from_arrow_schema(_FORMATTED_SCHEMA)
        ).withColumn("is_whole", lit(is_whole))

    long_ids_df = materialize(
        df.groupBy("conv_id").count().where(col("count") > part_turns).select("conv_id")
    )
    short_df = null_safe_join(df, long_ids_df, ["conv_id"], "left_anti").repartition(
        "conv_id"
    )
    whole_df = apply_template(
        short_df.withColumns({"part": lit(0), "is_context": lit(False)}), is_whole=True
    )
    if long_ids_df.isEmpty():
        return whole_df
    parts_df = _split_into_parts(
        null_safe_join(df, long_ids_df, ["conv_id"], "left_semi"),
        part_turns,
        context_turns,
    )
    return whole_df.unionByName(
        apply_template(parts_df.repartition(*_PART_KEYS), is_whole=False)
    )
