import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerlake.llm.bpe import Codec, Tokenizer
from ledgerlake.llm.token_counts import (
    LEAF_CHARS,
    TokenCountTree,
    apply_edits,
    build_token_counts,
    update_token_counts,
)
from ledgerlake.scratch import materialize
from tests.llm.corpus import make_documents_df, prose, table
from tests.llm.test_bpe import edge_case_texts

EDITS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "text": pa.string()})
)


@pytest.fixture(scope="module")
def codec(vocabulary) -> Codec:
    return Codec(vocabulary.read_text())


@pytest.fixture(scope="module")
def count(vocabulary):
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(vocabulary))
    return lambda text: len(reference_tokenizer.encode(text, add_special_tokens=False))


@given(
    edits=st.lists(st.tuples(st.integers(0, 90), st.integers(0, 40), edge_case_texts)),
    leaf_chars=st.integers(1, 9),
)
@settings(deadline=None, database=None, max_examples=200)
def test_incremental_count_matches_full_encoding_after_each_edit(
    codec, count, edits, leaf_chars
):
    tree, text = TokenCountTree(), ""
    for start, length, replacement in edits:
        apply_edits(codec, [tree], [[(start, length, replacement)]], leaf_chars)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.char_sums[1], tree.token_sums[1]) == (
            text,
            len(text),
            count(text),
        )


def test_updating_stored_trees_reencodes_only_around_edits(spark, vocabulary, count):
    long_text = prose(1, 50_000)
    cases = {
        1: (
            long_text,
            [(1000, 3, "X y"), (200_000, 0, "'s")],
            f"{long_text[:1000]}X y{long_text[1003:200_000]}'s{long_text[200_000:]}",
        ),
        2: (None, [(5, 5, "from nothing")], "from nothing"),
        3: (
            "two words",
            [(3, 1, None), None, (None, 2, "skipped"), (-4, None, "A ")],
            "A twowords",
        ),
        4: ("all gone", [(0, 99, "")], ""),
        None: ("as it was", None, "as it was"),
    }
    tokenizer = Tokenizer(spark, vocabulary)
    rows = [(doc_id, text, edits) for doc_id, (text, edits, _) in cases.items()] * 2
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), edits=EDITS_TYPE)
    trees_df = materialize(
        docs_df.withColumn("tree", build_token_counts("text", tokenizer))
    )
    results = trees_df.select(
        "doc_id",
        "tree.n_tokens",
        update_token_counts(col("tree"), col("edits"), tokenizer),
    ).collect()
    assert len(results) == len(rows)
    for doc_id, n_tokens, updated in results:
        original, _, expected = cases[doc_id]
        assert (n_tokens, updated.text, updated.n_tokens) == (
            count(original or ""),
            expected,
            count(expected),
        )
        assert updated.encoded_chars < 5 * LEAF_CHARS
    assert (
        make_documents_df(spark, [])
        .select(build_token_counts("text", tokenizer))
        .collect()
        == []
    )
