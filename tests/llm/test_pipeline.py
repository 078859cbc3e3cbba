from collections import Counter

import pytest
import tokenizers
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from ledgerlake.llm.queries import VOCABULARY_FILE
from ledgerlake.scratch import materialize, shared_folder
from ledgerlake.sources.folders import FileSystemClient
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    reference_repeated_spans,
    reference_simhash,
    with_clashing_columns,
    remove_spans,
)
from tests.support import read_rows


def collect_pipeline_outputs(spark, docs_df, folder: str) -> list[list]:
    outputs, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        outputs.append(docs_df.collect())
    return outputs


def test_each_stage_processes_previous_stage_output(spark, sample, vocabularies):
    docs_df = with_clashing_columns(spark.read.parquet(f"{sample}/documents.parquet"))
    filtered, deduplicated, cleaned, mixed, encoded = collect_pipeline_outputs(
        spark, docs_df, sample
    )

    retained_ids = {row.doc_id for row in filtered}
    confusion = Counter(
        (row["quality"], row["doc_id"] in retained_ids)
        for row in read_rows(sample, "labels")
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.2 * confusion[0, False]
    )

    fingerprints = {row.doc_id: reference_simhash(row.text) for row in filtered}
    component_ids = reference_connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 2
    )
    assert sorted(deduplicated) == sorted(
        row for row in filtered if component_ids[row.doc_id] == row.doc_id
    )

    spans = reference_repeated_spans(
        {row.doc_id: row.text for row in deduplicated}, 100
    )
    expected_texts = {
        row.doc_id: remove_spans(row.text.encode(), spans[row.doc_id]).decode(
            errors="ignore"
        )
        for row in deduplicated
    }
    assert {row.doc_id: row.text for row in cleaned} == expected_texts
    assert all(row.n_chars == len(row.text) for row in cleaned)

    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (cleaned, mixed)
    )
    assert set(mixed) < set(cleaned) and max(Counter(mixed).values()) in (2, 3)
    assert words_after == pytest.approx(words_before, abs=20)

    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(vocabularies / VOCABULARY_FILE)
    )
    expected = sorted(
        (row.doc_id, reference_tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    )
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected

    tables_before = len(FileSystemClient(spark).names(shared_folder(spark, "")))
    assert (
        sorted(
            (row.doc_id, row.ids)
            for row in corpus_pipeline.run_pipeline(spark, sample).collect()
        )
        == expected
    )
    assert (
        len(FileSystemClient(spark).names(shared_folder(spark, "")))
        == tables_before + 1
    )


def test_failed_build_resumes_after_last_completed_stage(spark, sample, tmp_path):
    def filter_even_ids(spark, docs_df, folder):
        return docs_df.filter("doc_id % 2 = 0")

    def inject_failure(spark, docs_df, folder):
        return docs_df.withColumn("text", raise_error("stopped").cast("string"))

    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.build_stage_outputs(
            spark,
            sample,
            str(tmp_path),
            [("first", filter_even_ids), ("second", inject_failure)],
        )
    results = corpus_pipeline.build_stage_outputs(
        spark,
        sample,
        str(tmp_path),
        [("first", inject_failure), ("second", filter_even_ids)],
    )
    assert results["second"].count() == sum(
        row["doc_id"] % 2 == 0 for row in read_rows(sample, "documents")
    )


def test_each_stage_handles_edge_case_rows(spark, sample):
    rows = [
        (-1, None, None),
        (-2, "", "a"),
        (None, "no id", "a"),
        *[(-3, "twice " * 9999, None)] * 2,
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", lit(None).cast("long")
    )
    counts = [
        len(stage(spark, docs_df, sample).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [5, 3, 5, 5, 5]


def test_handles_empty_input(spark, sample):
    assert (
        collect_pipeline_outputs(
            spark,
            spark.read.parquet(f"{sample}/documents.parquet").filter("doc_id IS NULL"),
            sample,
        )
        == [[]] * 5
    )
