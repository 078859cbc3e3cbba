import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from ledgerlake.llm.minimizers import segment_texts
from ledgerlake.llm.queries import repeated_passages
from ledgerlake.llm.repeats import find_repeats, remove_repeats
from ledgerlake.llm.run_length_index import RunLengthIndex, suffix_array
from tests.llm.corpus import (
    make_documents_df,
    reference_repeated_spans,
    prose,
    count_row_tuples,
    remove_spans,
)
from tests.support import read_rows


def encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8).astype(np.int32)


def collect_spans_by_id(repeats_df) -> dict:
    return {
        row.doc_id: [tuple(span) for span in row.spans] for row in repeats_df.collect()
    }


@given(st.text("abc", max_size=80))
@settings(deadline=None, database=None)
def test_suffix_array_sorts_suffixes(text):
    assert suffix_array(encode_symbols(text + "\0")).tolist() == sorted(
        range(len(text) + 1), key=lambda offset: text[offset:]
    )


@given(
    st.text("ab", max_size=40),
    st.integers(1, 4),
    st.lists(st.text("abc", max_size=12), min_size=1, max_size=4),
)
@settings(deadline=None, database=None)
def test_matching_statistics_return_longest_match_lengths(base_text, copies, affixes):
    text = base_text * copies
    patterns = [affix + base_text * 2 + affix for affix in affixes]
    lengths = np.array([len(pattern) for pattern in patterns])
    assert RunLengthIndex(encode_symbols(text)).matching_statistics(
        encode_symbols("".join(patterns)), lengths
    ).tolist() == [
        max(
            length
            for length in range(len(pattern) - offset + 1)
            if pattern[offset : offset + length] in text
        )
        for pattern in patterns
        for offset in range(len(pattern))
    ]


def test_repeated_text_adds_few_index_runs():
    text = prose(1, 300)
    assert (
        RunLengthIndex(encode_symbols(text * 50)).runs
        <= RunLengthIndex(encode_symbols(text)).runs + 10
    )


def test_each_window_belongs_to_one_segment_with_content_defined_anchor():
    passage = prose(2, 60).encode()
    texts = [prose(3, 2500).encode() + passage * 9, b"short", passage[7:], b"ab" * 200]
    anchor_by_window, positions = {}, []
    for anchor, text_index, start, end in zip(*segment_texts(texts, 100, 32)):
        for offset in range(start, end):
            assert (
                anchor_by_window.setdefault(
                    texts[text_index][offset : offset + 100], anchor
                )
                == anchor
            )
            positions.append((text_index, offset))
    assert positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 99)
    ]


def test_sample_repeats_match_brute_force(spark, sample):
    texts = {row["doc_id"]: row["text"] or "" for row in read_rows(sample, "documents")}
    expected = Counter()
    for doc_id, spans in reference_repeated_spans(texts, 100).items():
        original = texts[doc_id].encode()
        cleaned = remove_spans(original, spans)
        expected[
            doc_id,
            len(original),
            len(original) - len(cleaned),
            len(spans),
            sha256(cleaned).hexdigest(),
        ] += 1
    assert count_row_tuples(repeated_passages(spark, sample), "*") == expected


@pytest.mark.parametrize("max_anchor_pieces", [1024, 2])
def test_handles_boundaries_overlaps_and_skewed_anchors(spark, max_anchor_pieces):
    passage = prose(4, 80).encode("ascii", "ignore").decode()
    boilerplate = "All rights reserved by the people who wrote this."
    texts = {
        -5: None,
        0: "",
        1: passage,
        2: f"#{passage[:99]}#",
        3: f"%{passage[5:105]}%",
        4: passage,
        5: "z" * 100,
    }
    texts |= {
        6: "z" * 101,
        7: "xy" * 40_000,
        8: passage[:60],
        9: passage[60:],
        10: prose(5, 30_000) + passage * 2,
    }
    texts |= {
        11: f"{passage[:100]}{passage[200:300]}",
        12: f"{passage[:100]}!{passage[200:300]}",
    }
    texts |= {
        seed: f"{prose(seed, 12)} {prose(seed % 5, 6)} {boilerplate} {prose(seed % 3, 6)}"
        for seed in range(20, 90)
    }
    repeats_df = find_repeats(
        make_documents_df(spark, texts.items()), 100, max_anchor_pieces
    )
    assert collect_spans_by_id(repeats_df) == reference_repeated_spans(texts, 100)


@pytest.mark.parametrize("window", [2, 11])
def test_handles_short_windows_with_small_alphabet(spark, window):
    rng = random.Random(window)
    texts = {
        doc_id: "".join(rng.choices("a\0", k=rng.randint(0, 60)))
        for doc_id in range(60)
    }
    assert collect_spans_by_id(
        find_repeats(make_documents_df(spark, texts.items()), window)
    ) == reference_repeated_spans(texts, window)


def test_removal_preserves_columns_utf8_validity_and_duplicate_rows(spark):
    passage = prose(6, 40)
    docs_df = make_documents_df(
        spark,
        [*[(1, f"é{passage}é")] * 2, (2, f"a©{passage}èb"), (None, passage), (3, None)],
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = {
        (1, f"é{passage}é", "extra"): 2,
        (2, "ab", "extra"): 1,
        (None, "", "extra"): 1,
        (3, None, "extra"): 1,
    }
    assert count_row_tuples(cleaned_df, "doc_id", "text", "spans") == expected


def test_distinguishes_texts_with_same_id_on_32_bit_hash_collision(spark):
    texts_df = spark.range(300_000).select(
        sha2(col("id").cast("string"), 512).alias("text")
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("one"), F.max("text").alias("other")
    )
    text_a, text_b = hash_groups_df.filter("one < other").select("one", "other").first()
    cleaned_df = remove_repeats(
        make_documents_df(spark, [(1, text_a), (None, text_a), (None, text_b)])
    )
    assert count_row_tuples(cleaned_df, "doc_id", "text") == {
        (1, text_a): 1,
        (None, ""): 1,
        (None, text_b): 1,
    }


def test_handles_empty_input(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
