import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlake.llm.documents import seeded_sample
from ledgerlake.llm.quality import fit_quality_model, quality_score
from ledgerlake.llm.queries import fit_production_quality_model, quality_scores
from tests.llm.corpus import make_documents_df, prose, table
from tests.support import read_rows


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, words).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def score_texts(spark, texts, model) -> list[float]:
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", quality_score("text", model)
    )
    return [score for _, score in sorted(scored_df.collect())]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    rows = quality_scores(spark, sample).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    holdout = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    positive_rate = sum(label for _, label in holdout) / len(holdout)
    assert sum(row.predicted == label for row, label in holdout) >= 0.94 * len(holdout)
    assert sum((row.score - label) ** 2 for row, label in holdout) / len(
        holdout
    ) < 0.3 * positive_rate * (1 - positive_rate)


def test_held_out_labels_and_partitioning_do_not_change_the_model(
    spark, sample, tmp_path
):
    rows = read_rows(sample, "labels")
    flipped = [
        row | {"quality": 1 - row["quality"]} if is_held_out(row["doc_id"]) else row
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    assert fit_production_quality_model(
        docs_df.repartition(5), str(tmp_path)
    ) == fit_production_quality_model(docs_df, sample)


def test_scores_full_text_and_handles_edge_case_rows(spark):
    rows = [
        (doc_id, (prose if doc_id % 2 else junk)(doc_id, 150)) for doc_id in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    docs_df = make_documents_df(
        spark, [*rows, rows[0], (None, "x"), (90, None), (91, ""), (92, "x")]
    )
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, [*labels, labels[0], (None, 1), (90, 0), (91, 1), (92, None)]
        ),
    )
    texts = [prose(100, 50_000), prose(101, 300) + junk(102, 50_000), None, ""]
    clean_score, clean_prefix_score, null_score, empty_score = score_texts(
        spark, texts, model
    )
    assert (
        clean_score > 0.9
        and clean_prefix_score < 0.1
        and 0 < null_score == empty_score < 1
    )


def test_score_falls_back_to_prior_when_a_class_is_missing(spark):
    empty_model = fit_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert score_texts(spark, ["any text", None], empty_model) == [0.5, 0.5]
    positive_only_model = fit_quality_model(
        make_documents_df(spark, [(1, "short"), (2, "also")]),
        make_labels_df(spark, [(1, 1), (2, 1)]),
    )
    assert score_texts(spark, ["words"], positive_only_model) == [
        pytest.approx(0.75, abs=0.1)
    ]


def test_seeded_samples_are_bounded_and_nested(spark):
    ids_df = spark.range(20_000)
    small, large = (
        set(seeded_sample(ids_df.union(ids_df), "id", limit, seed=1).collect())
        for limit in (50, 500)
    )
    assert (len(small), len(large)) == (50, 500) and small < large
