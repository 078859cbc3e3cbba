import json
import random
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import bpe
from ledgerlake.llm.queries import VOCABULARY_FILE, token_round_trip
from tests.llm.corpus import make_documents_df, prose, table, count_row_tuples
from tests.support import read_rows

EDGE_CASE_FRAGMENTS = [
    *"ab'st \n\t\r\x1c\x85\xa0 .!ΣİéÉ́中😀12",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    "</w>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def codec(vocabulary) -> bpe.Codec:
    return bpe.Codec(vocabulary.read_text())


@pytest.fixture(scope="module")
def library(vocabulary) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(vocabulary))


def assert_matches_reference_tokenizer(codec, reference, texts):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=10))
@settings(deadline=None, database=None)
def test_encode_and_decode_match_reference_tokenizer(codec, library, texts):
    assert_matches_reference_tokenizer(codec, library, texts)


def test_long_words_and_texts_match_reference_tokenizer(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_CHUNKS", 100)
    monkeypatch.setattr(bpe, "_CHUNKS_AT_ONCE", 50_000)
    rng = random.Random(1)
    words = [
        "".join(rng.choices(letters, k=length))
        for letters in ("aeh", "=-*")
        for length in (95, 96, 97, 5000)
    ]
    assert_matches_reference_tokenizer(
        codec,
        library,
        [*words, "a" * 100_001, "中文" * 999, " " * 999, prose(1, 200_000)],
    )


def test_sample_matches_reference_tokenizer(spark, sample, vocabularies):
    reference = tokenizers.Tokenizer.from_file(str(vocabularies / VOCABULARY_FILE))
    expected = {}
    for row in read_rows(sample, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            row["doc_id"], len(ids), *(sha256(output).hexdigest() for output in outputs)
        ] = 1
    assert count_row_tuples(token_round_trip(spark, sample), "*") == expected


def test_edge_case_rows_round_trip(spark, vocabularies):
    tokenizer = bpe.Tokenizer(spark, vocabularies / "byte_bpe_50k.json")
    docs_df = make_documents_df(
        spark, [(1, None), (2, ""), (None, " Hé,\n\n 😀 "), (3, "x"), (3, "x")]
    )
    decoded_df = docs_df.withColumn("back", tokenizer.decode(tokenizer.encode("text")))
    assert count_row_tuples(decoded_df, "doc_id", "back") == {
        (1, ""): 1,
        (2, ""): 1,
        (None, " Hé,\n\n 😀 "): 1,
        (3, "x"): 2,
    }
    assert make_documents_df(spark, []).select(tokenizer.encode("text")).collect() == []

    token_ids_df = table(
        spark, [(None,), ([],), ([-1, None, 10**6, 64],)], ids=pa.list_(pa.int32())
    )
    assert count_row_tuples(token_ids_df, tokenizer.decode("ids")) == {
        ("",): 2,
        ("a",): 1,
    }


def test_rejects_unsupported_tokenizer_config(vocabularies):
    config = json.loads((vocabularies / "byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="supported"):
        bpe.Codec(json.dumps(config))
