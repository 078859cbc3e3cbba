import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerlake.llm.minhash import (
    MinHash,
    compare_texts,
    estimate_similarity,
    cluster_by_minhash,
    signature,
)
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    reference_shingles,
    prose,
    table,
    count_row_tuples,
)
from tests.support import read_rows


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return (
        intersection_size / (len(left) + len(right) - intersection_size)
        if left or right
        else 1.0
    )


def reference_clusters(texts: dict) -> dict:
    shingle_sets = {
        doc_id: set(reference_shingles(text, 5)) for doc_id, text in texts.items()
    }

    def are_similar(left: set, right: set) -> bool:
        return (
            min(len(left), len(right)) >= 0.79 * max(len(left), len(right))
            and jaccard(left, right) >= 0.8
        )

    return dict.fromkeys(
        reference_connected_components(shingle_sets, are_similar).items(), 1
    )


def test_similarity_approximates_full_text_jaccard(spark):
    words = prose(1, 20_000).split()
    variants = [
        " ".join([*words[:prefix_len], prose(2, 20_000 - prefix_len)])
        for prefix_len in range(0, 20_001, 4000)
    ]
    pairs = [(" ".join(words), text) for text in variants]
    pairs += [(None, ""), ("A  b", "a b"), ("", "word")]
    pairs_df = table(spark, pairs, one=pa.string(), other=pa.string())
    pairs_df = pairs_df.select(
        "one",
        "other",
        signature("one").alias("left"),
        signature("other").alias("right"),
    )
    estimates_df = pairs_df.select(
        "*",
        estimate_similarity(col("left"), col("right")),
        compare_texts(["one", "other"]),
    )
    for (
        left_text,
        right_text,
        left_sig,
        right_sig,
        estimate,
        comparison,
    ) in estimates_df.collect():
        exact = jaccard(
            set(reference_shingles(left_text, 5)),
            set(reference_shingles(right_text, 5)),
        )
        assert estimate == pytest.approx(exact, abs=0.13 if 0 < exact < 1 else 0)
        assert comparison == [
            (struct.pack(">128i", *left_sig).hex(), 1.0),
            (struct.pack(">128i", *right_sig).hex(), estimate),
        ]


def test_sample_clusters_match_brute_force(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    assert count_row_tuples(
        cluster_by_minhash(spark.read.parquet(f"{sample}/documents.parquet")), "*"
    ) == reference_clusters(texts)


@pytest.mark.parametrize("tile_bytes", [1 << 19, 4000])
def test_finds_edges_not_involving_first_bucket_member(spark, tile_bytes):
    rng = random.Random(3)
    base_words = prose(3, 120).split()

    def mutate_words(words: list[str], num_changes: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_changes)
        return [
            f"x{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    variants = [mutate_words(base_words, 3) for _ in range(12)]
    texts = dict(
        enumerate(
            " ".join(mutate_words(rng.choice(variants), rng.randint(0, 2)))
            for _ in range(70)
        )
    )
    config = MinHash(permutations=12, band_rows=1, tile_bytes=tile_bytes)
    assert count_row_tuples(
        cluster_by_minhash(make_documents_df(spark, texts.items()), config), "*"
    ) == reference_clusters(texts)


def test_handles_edge_case_texts_and_ids(spark):
    long_text = prose(4, 30_000)
    rows = [
        (2, None),
        (1, ""),
        (3, "\n"),
        (4, long_text),
        (4, long_text),
        (None, f"{long_text} more"),
        (None, "alone"),
        (5, "a b"),
    ]
    expected = {
        (1, 1): 1,
        (2, 1): 1,
        (3, 1): 1,
        (4, 4): 2,
        (None, 4): 1,
        (None, None): 1,
        (5, 5): 1,
    }
    assert (
        count_row_tuples(cluster_by_minhash(make_documents_df(spark, rows)), "*")
        == expected
    )


def test_handles_empty_input(spark):
    assert cluster_by_minhash(make_documents_df(spark, [])).collect() == []
