"""Word shingle sets and exact Jaccard similarity verification."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from hearthbook.llm.arrays import ngram_hashes
from hearthbook.llm.tasks import Columns, map_batches, text_chunks
from hearthbook.llm.words import word_hashes
from hearthbook.operators.joins import lookup_join


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

    A text shorter than ``shingle_words`` yields one shingle of all its words. A text with no words yields none.
    """
    words = word_hashes(text.lower())
    hashes = np.sort(ngram_hashes(words, max(1, min(shingle_words, len(words)))))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id`` and ``shingles`` (:func:`shingle_set` as bytes) for each UTF-8 text with at least one word."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in text_chunks(batches):
            packed_sets = [
                shingle_set(text, shingle_words).tobytes()
                for text in chunk["text"].to_pylist()
            ]
            yield {"doc_id": chunk["doc_id"], "shingles": packed_sets}

    return map_batches(texts, compute_shingles, "doc_id long, shingles binary").filter(
        length("shingles") > 0
    )


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``pairs`` (``one``, ``other``) whose full sets have Jaccard similarity of at least ``threshold``."""
    for side in ("one", "other"):
        pairs = lookup_join(pairs, sets.toDF(side, f"{side}_set"), [side])

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_similar = pa.array(
                map(
                    partial(_are_similar, threshold=threshold),
                    batch["one_set"],
                    batch["other_set"],
                )
            )
            yield {side: batch[side].filter(is_similar) for side in ("one", "other")}

    return map_batches(pairs, filter_similar, "one long, other long")


def _are_similar(
    one: pa.BinaryScalar, other: pa.BinaryScalar, threshold: Fraction
) -> bool:
    merged = np.sort(np.frombuffer(one.as_py() + other.as_py(), np.uint64))
    intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return (
        intersection_size * threshold.denominator
        >= (len(merged) - intersection_size) * threshold.numerator
    )
