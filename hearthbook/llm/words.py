"""Word-level text utilities. Words are delimited by ASCII whitespace (U+0009 to U+000D and U+0020)."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all
from xxhash import xxh3_64_intdigest

from hearthbook.llm.arrays import find_true_runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: str) -> Column:
    """Split a text column into an array of words. Null produces an empty array."""
    return regexp_extract_all(coalesce(col(text), lit("")), lit(WORD_PATTERN), 0)


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def word_bounds(code_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in an array of UTF-8 bytes or code points."""
    return find_true_runs(
        (code_units != 0x20) & ((code_units < 0x09) | (code_units > 0x0D))
    )


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def extract_word_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Concatenate the words in the sorted (start, end) spans, keeping the whitespace after all but the last word."""
    starts, _ = word_bounds(np.frombuffer(text, np.uint8))
    offsets = np.append(starts, len(text))
    return b"".join(
        text[offsets[start] : offsets[end]] for start, end in spans
    ).rstrip()
