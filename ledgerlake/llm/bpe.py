"""Byte-pair encoding and decoding with a byte-level vocabulary in the JSON format of the ``tokenizers`` package.

That package is used only for the file's normalizer and pre-tokenizer, as the vocabulary was built with their Unicode
tables. Merging is implemented in ``merges``. Text is first split into independently encodable ``chunks``, and each
worker keeps a bounded cache of their token ids.
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, islice, product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce

from ledgerlake.llm.batches import computed
from ledgerlake.llm.chunks import LATIN_LETTERS, chunk_texts
from ledgerlake.llm.documents import sanitise_text
from ledgerlake.llm.merges import Merges

_CHUNKS_AT_ONCE = 1 << 19
_REMEMBERED_CHUNKS = 400_000
_ID_BYTES = 4
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_SYMBOL = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256)
)


def _split_into_chunks(text: str) -> list[str]:
    return chunk_texts(pa.array([text]))[0].to_pylist()


class Codec:
    """Per-process encoder and decoder built from the JSON contents of a vocabulary file."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        hf_tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(
                settings
                | {
                    "model": {"type": "BPE", "vocab": {}, "merges": []},
                    "added_tokens": [],
                }
            )
        )
        self._normalize = (
            hf_tokenizer.normalizer or tokenizers.normalizers.Sequence([])
        ).normalize_str
        self._split = (
            hf_tokenizer.pre_tokenizer or tokenizers.pre_tokenizers.Sequence([])
        ).pre_tokenize_str
        self._check_supported(settings)
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    vocab.get(chr(symbol) + suffix, -1)
                    for symbol in range(max(_BYTE_OF_SYMBOL) + 1)
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        specials = {token["content"]: token["id"] for token in added_tokens}
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(specials, key=len, reverse=True))) or '(?!)'})"
        )
        self._special_ids = {
            token: token_id.to_bytes(_ID_BYTES, "little")
            for token, token_id in specials.items()
        }
        self._remembered: dict[str, bytes] = {}
        self._plain_symbols, self._is_plain = self._plain_words()

        self._is_byte_decoded = settings["decoder"] is not None
        bytes_by_id = {
            token_id: token.encode() for token, token_id in (vocab | specials).items()
        }
        if self._is_byte_decoded:
            non_special = vocab.keys() - specials
            bytes_by_id |= {
                vocab[token]: token.translate(_BYTE_OF_SYMBOL).encode("latin-1")
                for token in non_special
            }
        separator = b"" if self._is_byte_decoded else b" "
        token_bytes = (
            separator + bytes_by_id[i] if i in bytes_by_id else b""
            for i in range(max(bytes_by_id) + 2)
        )
        self._spellings = pa.array(token_bytes, pa.binary())

    def _check_supported(self, settings: dict) -> None:
        model, probe = (
            settings["model"],
            " It's 12  o'clock.\n\n中 \n x\t é,b: c; d!e? f# g$ h% i& j* (k)  ",
        )
        words = self._words(probe)
        if (
            model.get("type") != "BPE"
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token.get(option)
                for token in settings["added_tokens"]
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(
                len(_split_into_chunks(token["content"].join("00"))) > 1
                for token in settings["added_tokens"]
            )
            or (settings["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
            or not {*map(ord, "".join(words))} <= _BYTE_OF_SYMBOL.keys()
            or words
            != [
                word
                for chunk in _split_into_chunks(probe)
                for word in self._words(chunk)
            ]
        ):
            raise ValueError(
                "Only plain byte-level BPE vocabularies whose words end at white space are supported."
            )

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _plain_words(self) -> tuple[dict[int, str], Callable[[str], object]]:
        """Return the translation table and chunk predicate for the encoding fast path.

        Most chunks are a single word of Latin letters and can be translated character by character. The table and
        predicate are derived from the normalizer and pre-tokenizer, and apply only if translation matches their
        output for every pair of letters.
        """
        symbols = {
            ord(char): "".join(self._words(f"{char}a"))[:-1]
            for char in f" \n{LATIN_LETTERS}"
        }
        pairs = "".join(chain.from_iterable(product(LATIN_LETTERS, repeat=2)))
        prefixes = [
            p
            for p in ("", " ", "\n")
            if self._words(p + pairs) == [(p + pairs).translate(symbols)]
        ]
        return (
            symbols,
            re.compile(
                f"(?:{'|'.join([*prefixes, '(?!)'])})[{LATIN_LETTERS}]+"
            ).fullmatch,
        )

    def _merged(self, words: list[str]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        last_idx = np.cumsum(lengths) - 1
        symbol_ids = self._inner_ids[symbols]
        symbol_ids[last_idx] = self._final_ids[symbols[last_idx]]
        return self._merges.apply(symbol_ids, lengths)

    def _pieces(self, chunk: str) -> list[str | bytes]:
        """Split a chunk into pre-tokenized words and packed special token ids, preserving order."""
        parts = enumerate(self._special.split(chunk))
        return [
            *chain.from_iterable(
                [self._special_ids[part]] if i % 2 else self._words(part)
                for i, part in parts
            )
        ]

    def _encode_new(self, chunks: np.ndarray) -> np.ndarray:
        packed = np.empty(len(chunks), object)
        is_plain = np.fromiter(map(self._is_plain, chunks), bool, len(chunks))
        packed[is_plain] = self._merged(
            [chunk.translate(self._plain_symbols) for chunk in chunks[is_plain]]
        )
        pretokenized = [self._pieces(chunk) for chunk in chunks[~is_plain]]
        words = list(
            {*chain.from_iterable(pretokenized)}.difference(self._special_ids.values())
        )
        lookup_ids = dict(zip(words, self._merged(words))).get
        packed[~is_plain] = [
            b"".join(map(lookup_ids, pieces, pieces)) for pieces in pretokenized
        ]
        return packed

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, packed as 32-bit integers."""
        if len(self._remembered) > _REMEMBERED_CHUNKS:
            # Frequent chunks tend to be cached first, so evict the newer entries.
            self._remembered = dict(
                islice(self._remembered.items(), _REMEMBERED_CHUNKS // 2)
            )
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = np.fromiter(
            map(self._remembered.get, unique_chunks), object, len(unique_chunks)
        )
        cache_misses = np.flatnonzero(pd.isna(packed))
        packed[cache_misses] = self._encode_new(unique_chunks[cache_misses])
        self._remembered.update(zip(unique_chunks[cache_misses], packed[cache_misses]))
        return pa.array(packed, pa.binary()).take(dict_encoded.indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks, chunk_offsets = chunk_texts(texts.cast(pa.string()))
        starts = range(0, len(chunks) + 1, _CHUNKS_AT_ONCE)
        packed = pa.concat_arrays(
            [
                self._encode_chunks(chunks.slice(start, _CHUNKS_AT_ONCE))
                for start in starts
            ]
        )
        _, byte_offsets, ids = packed.buffers()
        token_offsets = (
            np.frombuffer(byte_offsets, np.int32)[chunk_offsets] // _ID_BYTES
        )
        return pa.ListArray.from_arrays(
            token_offsets, np.frombuffer(ids, "<i4", token_offsets[-1])
        )

    def count(self, texts: Sequence[str]) -> list[int]:
        return (
            self.encode(pa.array(texts, pa.string()))
            .value_lengths()
            .to_numpy()
            .tolist()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        flat_ids = np.minimum(
            ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
        )
        offsets = ids.offsets.to_numpy()
        texts = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets - offsets[0], self._spellings.take(flat_ids)
            ),
            b"",
        )
        separator_len = 0 if self._is_byte_decoded else 1
        return pa.array(
            [
                text[separator_len:].decode(errors="replace")
                for text in texts.to_pylist()
            ],
            pa.string(),
        )


def _apply_with_cached_codec(
    compute: Callable[..., pa.Array], shared: Broadcast, *arrays: pa.Array
) -> pa.Array:
    """Call ``compute`` with a codec cached in the broadcast value, which persists across tasks on a worker."""
    if "codec" not in shared.value:
        shared.value["codec"] = Codec(shared.value["definition"])
    return compute(shared.value["codec"], *arrays)


class Tokenizer:
    """Column functions for the vocabulary file at ``path``, which only needs to be readable from the driver."""

    def __init__(self, spark: SparkSession, path: str | Path):
        definition = Path(path).read_text(encoding="utf-8")
        # Validate on the driver so an unsupported file fails before the first task runs.
        Codec(definition)
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def computed(
        self, compute: Callable[..., pa.Array], return_type: str, *cols: Column
    ) -> Column:
        """Apply ``compute`` via ``batches.computed``, passing the ``Codec`` as its first argument."""
        return computed(
            partial(_apply_with_cached_codec, compute, self._shared), return_type, *cols
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, with no limit on text or word length. Null or empty text yields an empty array.

        Special tokens that appear in the text are mapped to their ids. None are added automatically.
        """
        return self.computed(Codec.encode, "array<int>", sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, keeping special tokens and skipping unknown ids.

        A null or empty array yields an empty string. If the vocabulary has no decoder, its raw tokens are joined with
        spaces.
        """
        return self.computed(
            Codec.decode, "string", coalesce(ids, array()).cast("array<int>")
        )
