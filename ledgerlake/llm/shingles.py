"""Hash a text's shingles (overlapping word n-grams).

Text is split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer words than the shingle size
produces a single shingle of all its words; a text with no words produces none.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

HASH_SEED = 42
_CHUNK_BYTES = 1 << 15
_WHITESPACE_OR_END = re.compile(rb"\s|\Z")


def _iter_word_chunks(text: bytes, shingle_size: int) -> Iterator[list[bytes]]:
    """Yield chunks of a few thousand words, overlapping so that each shingle falls in exactly one chunk."""
    words, start, is_short = [], 0, True
    while start < len(text):
        end = _WHITESPACE_OR_END.search(text, start + _CHUNK_BYTES).end()
        words += text[start:end].lower().split()
        if len(words) >= shingle_size:
            yield words
            words = words[len(words) - shingle_size + 1 :]
            is_short = False
        start = end
    if words and is_short:
        yield words


def _hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, strings, repeat(HASH_SEED)), np.uint64)


def shingle_hashes(text: bytes, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all shingles, joining each shingle's words with a space."""
    for words in _iter_word_chunks(text, shingle_size):
        yield _hash_strings(
            map(
                b" ".join,
                zip(
                    *(words[offset:] for offset in range(min(shingle_size, len(words))))
                ),
            )
        )


def combined_word_hashes(text: bytes, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield cheaper 64-bit shingle hashes by summing word hashes, each multiplied by an odd factor for its position."""
    factors = _hash_strings(
        b"%d" % position for position in range(shingle_size)
    ) | np.uint64(1)
    for words in _iter_word_chunks(text, shingle_size):
        yield np.correlate(_hash_strings(words), factors[: len(words)])
