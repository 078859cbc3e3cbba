"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns. Null text is treated as empty, text length is unbounded, empty input yields empty
output, and extra columns pass through regardless of their names.

When run as a script, it takes the input and output directories and resumes after the last completed stage.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from ledgerlake.llm.mixing import assign_cyclic_weights, mix_sources
from ledgerlake.llm.quality import quality_score
from ledgerlake.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    fit_production_quality_model,
    load_production_tokenizer,
    read_table,
)
from ledgerlake.llm.repeats import remove_repeats
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.scratch import materialize_with_cleanup, temporary_tables
from ledgerlake.session import build_session
from ledgerlake.sources.folders import FileSystemClient

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a quality score of at least ``MIN_QUALITY``. Duplicate rows are all kept or all dropped."""
    return docs.filter(
        quality_score("text", fit_production_quality_model(docs, sf_dir)) >= MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte substrings and recompute ``n_chars``. No rows are dropped."""
    return remove_repeats(docs, min_bytes=100).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0-3 times so per-source word counts follow ``SOURCE_WEIGHTS``. Rows with no words are dropped."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_copies=3
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return ``doc_id``, ``source``, ``ids`` and ``n_tokens``."""
    encoded = docs.select(
        "doc_id", "source", load_production_tokenizer(spark).encode("text").alias("ids")
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_to_weights),
    ("bpe_encoding", encode_texts),
]


def _run_stages(stages: Sequence[Stage], spark: SparkSession, sf_dir: str) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream, (_, stage) = stages
    return materialize_with_cleanup(
        spark, lambda: stage(spark, _run_stages(upstream, spark, sf_dir), sf_dir)
    )


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written as Parquet under ``spark.checkpoint.dir`` and read again.

    Once a stage is written, its working tables and the result of the stage before it are removed.
    """
    return _run_stages(STAGES, spark, sf_dir)


def build_stage_outputs(
    spark: SparkSession, sf_dir: str, output_dir: str, stages: Sequence[Stage] = STAGES
) -> dict[str, DataFrame]:
    """Write each stage's output to ``<output_dir>/<name>`` and return the DataFrames keyed by stage name.

    Output is renamed into place only when complete, and stages with existing output are skipped. An interrupted job
    therefore resumes when given the same ``output_dir``. Use a new directory if the documents or settings change.
    """
    fs = FileSystemClient(spark)
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in stages:
        if not fs.exists(f"{output_dir}/{name}"):
            temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
            with temporary_tables(spark):
                stage(spark, docs, sf_dir).write.parquet(temp_path, compression="zstd")
            fs.move(temp_path, f"{output_dir}/{name}")
        docs = results[name] = spark.read.parquet(f"{output_dir}/{name}")
    return results


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to the token ids of a training mix."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    options = parser.parse_args()
    for name, result in build_stage_outputs(
        build_session("corpus pipeline"), options.tables, options.output
    ).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
