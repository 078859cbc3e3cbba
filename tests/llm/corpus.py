"""Synthetic documents and simple reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key row place rank variant start end edges spans kept anchor fingerprint node root digest signature size count "
    "copies target score quality fold part first number block vector ids main_text col"
).split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = "the ing on er ré sch ö ción an st ly ou ea".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def table(spark, rows: Iterable[tuple], **types: pa.DataType) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return with_clashing_columns(spark.createDataFrame(arrow_table).repartition(3))


def make_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def count_row_tuples(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def reference_shingles(text: str | None, length: int) -> list[str]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        [
            " ".join(words[i : i + length])
            for i in range(max(len(words) - length + 1, 1))
        ]
        if words
        else []
    )


def reference_simhash(text: str | None) -> int:
    hashes = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}"
        for shingle in reference_shingles(text, 3)
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(nodes: dict, has_edge: Callable) -> dict:
    """Map each key to the smallest key in its connected component. ``has_edge`` is called on pairs of values."""
    roots = {key: key for key in nodes}
    for left, right in combinations(nodes, 2):
        if roots[left] != roots[right] and has_edge(nodes[left], nodes[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots


def reference_repeated_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                duplicate_mask[offset : offset + window] = b"x" * window
            seen.add(data[offset : offset + window])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data
