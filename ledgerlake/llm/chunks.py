"""Split text at boundaries that do not affect tokenization.

A boundary occurs where a space or line feed follows a non-whitespace character, or where punctuation follows a Latin
letter. The substrings between boundaries are *chunks*, typically a word with its leading space.
"""

import re
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa

LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

_WORD_END_PATTERN = re.compile(r"(?<=\S)(?=[ \n])|\Z")
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the boundary type each byte triggers and the types its two preceding bytes allow."""
    triggers = np.zeros(256, np.uint8)
    allowed = np.full((256, 256), _BEFORE_SPACE, np.uint8)
    triggers[[*b" \n"]], triggers[[*b".,:;!?#$%&*)"]] = (
        _BEFORE_SPACE,
        _BEFORE_PUNCTUATION,
    )
    for characters, flags in (
        (LATIN_LETTERS, _BEFORE_SPACE | _BEFORE_PUNCTUATION),
        (_WHITE_SPACE, 0),
    ):
        for *leading_bytes, last_byte in map(str.encode, characters):
            allowed[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
                flags
            )
    return triggers, allowed


_ASKED, _ALLOWED = _build_boundary_tables()


def chunk_texts(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into chunks without copying the string data.

    Returns the chunks and an offsets array: the index of each text's first chunk, followed by the total chunk count.
    """
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(buffer, np.uint8)[bounds[0] : bounds[-1]]
    positions = np.flatnonzero(_ASKED[data] > 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (
        _ASKED[data[positions]]
        & _ALLOWED[data.take(positions - 2, mode="clip"), data[positions - 1]]
    )
    is_boundary[bounds - bounds[0]] = True
    splits = (np.flatnonzero(is_boundary) + bounds[0]).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), buffer
    ), np.searchsorted(splits, bounds)


def split_into_sections(text: str, min_length: int) -> Iterator[str]:
    """Yield sections of ``text``, splitting at the first word-ending space or line feed after ``min_length`` chars."""
    start = 0
    while start < len(text):
        end = _WORD_END_PATTERN.search(text, start + min_length).end()
        yield text[start:end]
        start = end
