"""Incremental token counts that are updated after edits without re-encoding the whole document.

A document is split into *leaves*: short runs of pre-tokens that end where whitespace begins, so no token or
pre-tokenization decision crosses a leaf boundary. A segment tree of the leaves' character and token counts is stored
with the text. An edit searches the tree by character offset for the affected leaves, including one character of context
on each side. Only those leaves are re-split and re-encoded, and only their ancestors' sums are updated. The root holds
the document's total.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain, islice, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_type

from ledgerlake.llm.bpe import Codec, Tokenizer
from ledgerlake.llm.chunks import split_into_sections
from ledgerlake.llm.documents import sanitise_text

LEAF_CHARS = 256
EDITS_TYPE = "array<struct<start long, length long, text string>>"
_TOKEN_COUNT_ARROW_TYPE = pa.struct(
    {"text": pa.string()}
    | dict.fromkeys(["n_tokens", "n_tokens_before", "encoded_chars"], pa.int64())
    | dict.fromkeys(["char_sums", "token_sums"], pa.list_(pa.int32()))
)
TOKEN_COUNT_TYPE = from_arrow_type(_TOKEN_COUNT_ARROW_TYPE).simpleString()


def _build_segment_tree(leaves: list[int]) -> list[int]:
    """Build a sum tree in heap order: node 1 is the root, node n has children 2n and 2n + 1, unused leaves are 0."""
    level = leaves + [0] * ((1 << len(leaves).bit_length()) - len(leaves))
    nodes = level
    while len(level) > 1:
        level = [left + right for left, right in zip(level[::2], level[1::2])]
        nodes = level + nodes
    return [0, *nodes]


class LeafReplacement(NamedTuple):
    """A range of leaf ``nodes`` and the texts of the new ``leaves`` that replace them."""

    nodes: range
    leaves: list[str]


class TokenCountTree:
    """A text and its segment tree of character and token counts."""

    def __init__(
        self,
        text: str = "",
        char_sums: Sequence[int] = (0, 0),
        token_sums: Sequence[int] = (0, 0),
    ):
        self.text = text
        self.char_sums = list(char_sums)
        self.token_sums = list(token_sums)
        self.encoded_chars = 0

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the node index and start of the leaf containing ``offset``, which is clamped to the text."""
        offset = min(max(offset, 0), len(self.text) - 1)
        node = 1
        start = 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if offset >= start + self.char_sums[node]:
                start = start + self.char_sums[node]
                node = node + 1
        return node, start

    def edit(
        self, start: int, length: int, new_text: str, leaf_chars: int
    ) -> LeafReplacement:
        """Apply an edit to the text. The tree is stale until the returned leaves are counted and passed to ``settle``."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        (first_leaf, region_start), (last_leaf, last_start) = self._leaf_at(
            start - 1
        ), self._leaf_at(end)
        region = (
            self.text[region_start:start]
            + new_text
            + self.text[end : last_start + self.char_sums[last_leaf]]
        )
        self.text = self.text[:start] + new_text + self.text[end:]
        self.encoded_chars += len(region)
        nodes = range(first_leaf, last_leaf + 1)
        # Leaves may grow to three times the target size before the tree is rebuilt with more leaves.
        fill_size = len(region) // len(nodes) + 1
        return LeafReplacement(
            nodes,
            list(
                split_into_sections(
                    region, fill_size if fill_size <= 3 * leaf_chars else leaf_chars
                )
            ),
        )

    def settle(self, replacement: LeafReplacement, token_counts: list[int]) -> None:
        """Replace the leaves and update their ancestors' sums, or rebuild the tree if the new leaves do not fit."""
        nodes, leaves = replacement.nodes, list(
            zip(map(len, replacement.leaves), token_counts)
        )
        if len(leaves) > len(nodes):
            sums = list(zip(self.char_sums, self.token_sums))
            leaves = [
                leaf
                for leaf in (
                    *sums[len(sums) // 2 : nodes.start],
                    *leaves,
                    *sums[nodes.stop :],
                )
                if leaf[0]
            ]
            self.char_sums, self.token_sums = (
                _build_segment_tree(list(values)) for values in zip(*leaves)
            )
            return
        for node, (char_count, token_count) in zip_longest(
            nodes, leaves, fillvalue=(0, 0)
        ):
            char_delta = char_count - self.char_sums[node]
            token_delta = token_count - self.token_sums[node]
            for levels_up in range(node.bit_length()):
                self.char_sums[node >> levels_up] += char_delta
                self.token_sums[node >> levels_up] += token_delta


def apply_edits(
    codec: Codec,
    texts: list[TokenCountTree],
    edits: list[list[tuple]],
    leaf_chars: int = LEAF_CHARS,
) -> None:
    """Apply each text's (start, length, new_text) edits in order, encoding the n-th edits of all texts as one batch."""
    pending, edit_index = list(zip(texts, edits)), 0
    while pending := [
        (tree, doc_edits) for tree, doc_edits in pending if edit_index < len(doc_edits)
    ]:
        replacements = [
            tree.edit(*doc_edits[edit_index], leaf_chars) for tree, doc_edits in pending
        ]
        token_counts = iter(
            codec.count(
                [
                    *chain.from_iterable(
                        replacement.leaves for replacement in replacements
                    )
                ]
            )
        )
        for (tree, _), replacement in zip(pending, replacements):
            tree.settle(replacement, [*islice(token_counts, len(replacement.leaves))])
        edit_index += 1


def _edit_and_serialize(
    codec: Codec, trees: list[TokenCountTree], edits: pa.Array, leaf_chars: int
) -> pa.Array:
    valid_edits = (
        [edit for edit in row or () if edit and edit["start"] is not None]
        for row in edits.to_pylist()
    )
    edit_tuples = [
        [(edit["start"], edit["length"] or 0, edit["text"] or "") for edit in row]
        for row in valid_edits
    ]
    counts_before = [(tree.token_sums[1], tree.encoded_chars) for tree in trees]
    apply_edits(codec, trees, edit_tuples, leaf_chars)
    rows = [
        (
            tree.text,
            tree.token_sums[1],
            tokens_before,
            tree.encoded_chars - chars_before,
            tree.char_sums,
            tree.token_sums,
        )
        for tree, (tokens_before, chars_before) in zip(trees, counts_before)
    ]
    return pa.array(rows, _TOKEN_COUNT_ARROW_TYPE)


def _count_batch(
    codec: Codec, texts: pa.Array, edits: pa.Array, leaf_chars: int
) -> pa.Array:
    trees = [TokenCountTree() for _ in range(len(texts))]
    apply_edits(
        codec, trees, [[(0, 0, text)] for text in texts.to_pylist()], leaf_chars
    )
    return _edit_and_serialize(codec, trees, edits, leaf_chars)


def _recount_batch(
    codec: Codec, stored: pa.Array, edits: pa.Array, leaf_chars: int
) -> pa.Array:
    trees = [
        (
            TokenCountTree(row["text"], row["char_sums"], row["token_sums"])
            if row
            else TokenCountTree()
        )
        for row in stored.to_pylist()
    ]
    return _edit_and_serialize(codec, trees, edits, leaf_chars)


def build_token_counts(
    text: Column | str,
    tokenizer: Tokenizer,
    edits: Column | None = None,
    leaf_chars: int = LEAF_CHARS,
) -> Column:
    """Return a struct of ``text``, ``n_tokens`` and the segment tree, to store and pass to ``update_token_counts``.

    Any ``edits`` are applied to the new tree immediately, as in ``update_token_counts``. Null text is treated as empty
    and has 0 tokens. Texts may be of any length; a span without whitespace stays in a single leaf.
    """
    edits = (lit(None) if edits is None else edits).cast(EDITS_TYPE)
    return tokenizer.computed(
        partial(_count_batch, leaf_chars=leaf_chars),
        TOKEN_COUNT_TYPE,
        sanitise_text(text),
        edits,
    )


def update_token_counts(
    stored: Column, edits: Column, tokenizer: Tokenizer, leaf_chars: int = LEAF_CHARS
) -> Column:
    """Apply ``edits`` to a struct from ``build_token_counts`` and return the updated struct.

    ``n_tokens_before`` is the count before the edits, and ``encoded_chars`` is the number of characters re-encoded.

    ``edits`` is an array of (start, length, text), each replacing ``length`` code points at ``start`` with ``text``.
    Each edit applies to the result of the previous ones, and ranges are clamped to the document. A null length is
    treated as 0 and a null text as empty. An edit that is null or has a null start is skipped. A null ``edits`` array
    is a no-op, and a null ``stored`` is treated as an empty document.
    """
    return tokenizer.computed(
        partial(_recount_batch, leaf_chars=leaf_chars),
        TOKEN_COUNT_TYPE,
        stored,
        edits.cast(EDITS_TYPE),
    )
