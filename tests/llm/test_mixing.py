import re
from collections import Counter
from itertools import cycle, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, length

from ledgerlake.llm.mixing import (
    assign_cyclic_weights,
    allocate_budget,
    mix_sources,
    nearest_subset_sum,
    plan_mix,
)
from ledgerlake.llm.queries import source_mix
from tests.llm.corpus import make_documents_df, prose, table, count_row_tuples
from tests.support import read_rows


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(0, 5)), min_size=1, max_size=4),
    st.integers(0, 200),
)
@settings(deadline=None, database=None)
def test_nearest_subset_sum_matches_brute_force(size_counts, budget):
    sizes, counts = np.array(size_counts).T
    selected_counts = nearest_subset_sum(sizes, counts, budget)
    reachable_sums = {
        int(sizes @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert sizes @ selected_counts == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_allocates_large_budget_exactly_and_proportionally():
    sizes = np.arange(1, 20_001)
    counts = np.maximum(10**9 // sizes**2, 1)
    budget = int(sizes @ counts * 0.3)
    selected_counts = allocate_budget(
        sizes, counts, np.random.default_rng(1).random(len(sizes)), budget
    )
    assert sizes @ selected_counts == budget and (selected_counts <= counts).all()
    assert selected_counts[15_000:].sum() == pytest.approx(
        0.3 * counts[15_000:].sum(), rel=0.05
    )


def test_sample_mix_minimizes_deviation_from_targets(spark, sample):
    docs = read_rows(sample, "documents")
    sizes = {
        row["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        for row in docs
    }
    source_sizes = Counter()
    selected_sizes = Counter()
    for row in docs:
        source_sizes[row["source"]] += sizes[row["doc_id"]]
    targets = reference_targets(source_sizes)
    mix = source_mix(spark, sample).collect()
    assert {row.doc_id: row.size for row in mix} == sizes
    for row in mix:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in [copies * row.size for copies in range(4)]
        selected_sizes[row.source] += row.taken
    for source, target in targets.items():
        full_passes, budget = divmod(round(target), source_sizes[source])
        sums_bitset = 1
        for size in (row.size for row in mix if row.source == source):
            sums_bitset |= sums_bitset << size
        min_deviation = min(
            abs(total - budget)
            for total, bit in enumerate(f"{sums_bitset:b}"[::-1])
            if bit == "1"
        )
        assert (
            abs(selected_sizes[source] - full_passes * source_sizes[source] - budget)
            == min_deviation
        )


def test_handles_caps_ties_and_edge_cases_deterministically(spark):
    rows = [(i, "one two\tthree\nfour", "hot") for i in range(600)]
    rows += [
        (700, "a\xa0b c", "Z"),
        (701, None, "empty"),
        (702, "", "hot"),
        (703, prose(1, 2000), None),
    ]
    rows += [(704, "x y", "é"), (704, "x y", "é"), (None, "z", "é")]
    docs_df = make_documents_df(spark, rows)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    assert count_row_tuples(weights_df, "*") == dict.fromkeys(
        [("Z", 5), ("empty", 2), ("hot", 1), ("é", 5), (None, 2)], 1
    )

    plan = plan_mix(docs_df, weights_df).collect()
    targets = reference_targets({"Z": 2, "empty": 0, "hot": 2400, "é": 5, None: 2000})
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum(
        row.size * row.copies for row in plan if row.source == "hot"
    ) == pytest.approx(targets["hot"], abs=2)
    copies = Counter()
    for row in plan:
        copies[row.doc_id,] += row.copies
    assert [copies[doc_id,] for doc_id in (700, 701, 702, 703, 704, None)] == [
        3,
        0,
        0,
        1,
        6,
        3,
    ]

    mixed_df = mix_sources(docs_df.repartition(7), weights_df)
    assert mixed_df.columns == docs_df.columns
    assert count_row_tuples(mixed_df, "doc_id") == copies


def test_uses_custom_sizes_and_weights(spark):
    docs_df = make_documents_df(
        spark, [(i, "x" * (i % 7 + 1), "abc"[i % 3]) for i in range(210)]
    )
    weights_df = table(
        spark,
        [("a", 3.0), ("b", 1.0), ("unused", 9.0)],
        source=pa.string(),
        weight=pa.float64(),
    )
    plan_df = plan_mix(docs_df, weights_df, size=length("text"), share=0.5, seed=2)
    selected_sizes_df = plan_df.groupBy("source").agg(expr("sum(size * copies)"))
    assert dict(selected_sizes_df.collect()) == {"a": 315, "b": 105, "c": 0}


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []
