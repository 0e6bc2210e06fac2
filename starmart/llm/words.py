"""Words of many texts at once, as codes into a list of distinct words.

Model scoring needs something per word, but most words of a batch repeat.  An
Arrow batch of texts is split and dictionary-encoded in native code, the costly
part runs once per distinct word, and NumPy gathers the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = np.uint64(0x9E3779B97F4A7C15)
MARKS = """.,;:!?"'`()[]{}<>*_-/\\|#$%&+=~^@…–—“”„‘’«»¡¿"""


@dataclass
class WordCodes:
    """``codes[starts[i]:starts[i + 1]]`` are the words of text i, as places in ``words``."""

    words: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def row_key(*more: str) -> Column:
    """A document's id with a hash of its text: different documents can share an id, or have none.

    Such keys are equal where all fields are, nulls included.
    """
    return F.struct("doc_id", *more, F.xxhash64("text").alias("text_hash"))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text each, so a
    task's memory follows its longest text and not the rows per batch."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def word_codes(texts: pa.Array, lower: bool = False) -> WordCodes:
    """Split texts at ASCII white space; a null or blank text has no words."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.string()), "")))
    starts = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
    encoded = split.flatten().dictionary_encode()
    codes, words = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary
    empty = pc.index(words, pa.scalar("")).as_py()
    if empty >= 0:
        kept = codes != empty
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        codes = codes[kept]
    return WordCodes(pc.utf8_lower(words) if lower else words, codes, starts)


def total_per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one row per word) over each text; 0 for a text without words."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), dtype=np.float64)
    filled = starts[1:] > starts[:-1]
    if filled.any():
        out[filled] = np.add.reduceat(values, starts[:-1][filled], axis=0)
    return out


def without_marks(words: pa.Array) -> pa.Array:
    """Words without the punctuation at their ends."""
    return pc.utf8_trim(words, MARKS)


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all words in a row, first byte of each word, its number of bytes)."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer("".join(words.to_pylist()).encode(), np.uint8).astype(np.uint64), np.cumsum(sizes) - sizes, sizes


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hash of each word: its bytes as digits of a number, mixed; 0 for an empty word."""
    letters, first, sizes = word_bytes(words)
    powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, PRIME, np.uint64))
    hashes, filled = np.zeros(len(words), np.uint64), sizes > 0
    if filled.any():
        place = np.arange(len(letters)) - np.repeat(first, sizes)
        total = np.add.reduceat((letters + np.uint64(1)) * powers[place], first[filled]) * PRIME
        hashes[filled] = (total ^ (total >> np.uint64(29))) | np.uint64(1)
    return hashes
