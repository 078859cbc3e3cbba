import random
from itertools import combinations

import pyarrow as pa
import pytest

from ledgerlake.llm.queries import near_duplicate_groups
from ledgerlake.llm.simhash import (
    find_nearby_anchors,
    choose_parity_bits,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    reference_simhash,
    prose,
    table,
    count_row_tuples,
)
from tests.support import read_rows


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints() -> list[int]:
    rng = random.Random(1)
    centres = [0, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = {
        centre
        ^ sum(
            1 << bit
            for bit in rng.sample(
                [0, 1, 30, 31, 32, 62, 63, *range(5, 60, 7)], num_flips
            )
        )
        for centre in centres
        for num_flips in [0, 1, 1, 1, 2, 2, 2, 2, 3, 3]
    }
    return sorted(fingerprint - 2**63 for fingerprint in fingerprints)


@pytest.mark.parametrize(
    ("max_distance", "parity_bits"), [(2, 5), (2, 6), (3, 4), (1, 3)]
)
def test_finds_each_near_duplicate_pair_exactly_once(spark, max_distance, parity_bits):
    fingerprints = generate_clustered_fingerprints()
    pairs_df = find_near_duplicate_pairs(
        table(spark, zip(fingerprints), fingerprint=pa.int64()),
        max_distance,
        parity_bits,
    )
    expected = {
        pair: 1
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert count_row_tuples(pairs_df, "fingerprint", "other") == expected


@pytest.mark.parametrize(("reach", "anchors"), [(1, 1), (3, 156)])
def test_every_fingerprint_has_same_anchor_count(spark, reach, anchors):
    fingerprints = generate_clustered_fingerprints()
    anchors_df = find_nearby_anchors(
        table(spark, zip(fingerprints), fingerprint=pa.int64()), reach, parity_bits=5
    )
    assert count_row_tuples(anchors_df, "fingerprint") == dict.fromkeys(
        zip(fingerprints), anchors
    )


def test_uses_more_parity_bits_for_large_fingerprint_counts():
    assert [
        choose_parity_bits(count, max_distance=2)
        for count in (0, 10**9, 10**10, 10**12)
    ] == [5, 5, 6, 6]


def test_sample_groups_match_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(sample, "documents")
    }
    component_ids = reference_connected_components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 2
    )
    expected = {
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id]): 1
        for doc_id, fingerprint in fingerprints.items()
    }
    assert (
        count_row_tuples(
            near_duplicate_groups(spark, sample),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_handles_edge_case_texts_and_ids(spark):
    long_text = prose(1, 40_000)
    rows = [
        (5, None),
        (4, ""),
        (6, " \t\n"),
        (7, "One"),
        (8, "one "),
        (9, "É a"),
        (10, "é a"),
        (11, "a\xa0b\x1cc d"),
    ]
    rows += [
        (12, long_text),
        (12, long_text),
        (None, f"{long_text} more"),
        (None, "alone here"),
        (13, "a b c d"),
    ]
    docs_df = make_documents_df(spark, rows)
    component_ids = [4, 4, 4, 7, 7, 9, 10, 11, 12, 12, 12, None, 13]
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in simhash_groups(docs_df).collect()
    ]
    expected = [
        (doc_id, reference_simhash(text), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_tuples(deduplicated_df, "doc_id") == dict.fromkeys(
        zip(component_ids), 1
    )


def test_handles_empty_input(spark):
    assert simhash_groups(make_documents_df(spark, [])).collect() == []
