import math
import random

import duckdb
import pyarrow as pa
import pytest

from ledgerlake.llm.bit_slices import build_index, search
from ledgerlake.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.llm.corpus import table, count_row_tuples


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def reference_search(vectors: dict, k: int) -> dict:
    quantized = {
        vec_id: [math.floor(256 * value) for value in vector]
        for vec_id, vector in vectors.items()
    }
    results = {}
    for query_id, query in quantized.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in quantized.items()
        }
        top_k = sorted(
            scores.keys() - {query_id},
            key=lambda vec_id, scores=scores: (-scores[vec_id], vec_id),
        )[:k]
        results |= {
            (query_id, rank, vec_id, scores[vec_id]): 1
            for rank, vec_id in enumerate(top_k, 1)
        }
    return results


def test_sample_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample}/embeddings.parquet'"
        )
        expected = dict.fromkeys(
            connection.execute(NEAREST_EMBEDDINGS_SQL).fetchall(), 1
        )
    assert (
        count_row_tuples(
            nearest_embeddings(spark, sample), "query_id", "rank", "vec_id", "score"
        )
        == expected
    )


@pytest.mark.parametrize(
    "values",
    [[-1 / 256, 0, 1 / 256], [-2e6, -0.3, 0.001, 7.5, 2e6]],
    ids=["ties", "wide"],
)
def test_searches_variable_length_vectors_across_blocks(spark, values):
    rng = random.Random(1)
    vectors = {
        vec_id: rng.choices(values, k=rng.choice([0, 3, 19, 19]))
        for vec_id in range(-20, 280)
    }
    df = make_embeddings_df(spark, vectors.items())
    result_df = search(build_index(df, block_values=1), df, k=4, block_values=1)
    assert count_row_tuples(result_df, "*") == reference_search(vectors, 4)


def test_skips_invalid_rows_and_allows_fewer_than_k_results(spark):
    valid = {1: [0.5, -0.5], 2: [0.0, 0.0], 3: [-0.5, 0.25]}
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [math.inf]),
        (8, [1e30]),
        (None, [1.0, 1.0]),
    ]
    df = make_embeddings_df(
        spark, [*valid.items(), *invalid, (1, valid[1]), (2, [9.0, 9.0])]
    )
    assert count_row_tuples(search(build_index(df), df, k=5), "*") == reference_search(
        valid, 5
    )


def test_returns_no_results_for_empty_inputs_or_self_match(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    for corpus_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search(build_index(corpus_df), queries_df, k=5).collect() == []
