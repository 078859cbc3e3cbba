"""Reports that run the operators with production settings on a directory of ``<name>.parquet`` tables.

Long outputs are reported as SHA-256 digests, so that two runs can be compared row by row.
"""

import os
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.llm.batches import split_batch
from ledgerlake.llm.bit_slices import build_index, search
from ledgerlake.llm.bpe import Codec, Tokenizer
from ledgerlake.llm.chat import format_conversations
from ledgerlake.llm.chat_templates import parse_instructions, unescape
from ledgerlake.llm.documents import sanitise_text
from ledgerlake.llm.main_text import fit_page_model, label_by_markup, main_text
from ledgerlake.llm.mixing import assign_cyclic_weights, plan_mix
from ledgerlake.llm.quality import QualityModel, fit_quality_model, quality_score
from ledgerlake.llm.repeats import find_repeats
from ledgerlake.llm.simhash import simhash_groups

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"

NEAREST_EMBEDDINGS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.components, c.components)]), 0)::BIGINT AS score
    FROM quantised q JOIN quantised c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

_CONVERSATION_REPORT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_production_tokenizer(
    spark: SparkSession, vocab_dir: str | None = None
) -> Tokenizer:
    """Load the tokenizer from ``vocab_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer(
        spark, Path(vocab_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_production_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model on the labels in ``data_dir``, holding out one fifth for evaluation."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~_is_held_out())
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages whose markup identifies it."""
    pages = read_table(spark, data_dir, "pages")
    extracted = pages.select(
        "page_id",
        "url",
        main_text("html", fit_page_model(label_by_markup(pages))).alias("text"),
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what substring deduplication removes from each document, with a minimum match of 100 bytes."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(read_table(spark, data_dir, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at a maximum Hamming distance of 2."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix of the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_copies=3
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def _round_trip_digests(codec: Codec, texts: pa.Array) -> pa.Array:
    encoded = codec.encode(texts)
    outputs = {
        "ids_sha256": (ids.values.to_numpy().astype("<u4") for ids in encoded),
        "decoded_sha256": (text.as_buffer() for text in codec.decode(encoded)),
    }
    digests = {
        name: [sha256(value).hexdigest() for value in values]
        for name, values in outputs.items()
    }
    return pa.record_batch(
        {"n_tokens": encoded.value_lengths().cast(pa.int64())} | digests
    ).to_struct_array()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document in the same worker, so that only token counts and digests are transferred."""
    schema = "struct<n_tokens long, ids_sha256 string, decoded_sha256 string>"
    report = load_production_tokenizer(spark).computed(
        _round_trip_digests, schema, sanitise_text("text")
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", report.alias("report"))
        .select("doc_id", "report.*")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors, scale=256),
        vectors.where(col("vec_id") % 50 == 0),
        k=5,
        scale=256,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the ``MIN_QUALITY`` threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score("text", fit_production_quality_model(docs, data_dir))
    scored_docs = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= MIN_QUALITY).cast("int")
    )


def _summarise_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for part in parts:
        for role, text in parse_instructions(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
        rewrites_history |= part["rewrites_history"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )


def _summarise_conversation_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for sub_batch in split_batch(batch)
        for part in sub_batch.to_pylist()
    )
    reports = (
        _summarise_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := [*islice(reports, 4096)]:
        yield pa.record_batch(
            [*map(list, zip(*rows))], schema=_CONVERSATION_REPORT_SCHEMA
        )


def build_conversation_report(turns: DataFrame) -> DataFrame:
    """Format conversations, then summarise the turns and loss mask parsed back from each one's output."""
    formatted = format_conversations(turns).drop("turn_spans")
    multipart = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered_parts = formatted.where("is_whole").union(multipart)
    return ordered_parts.mapInArrow(
        _summarise_conversation_batches, from_arrow_schema(_CONVERSATION_REPORT_SCHEMA)
    )
