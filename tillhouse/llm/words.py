"""Word splitting, as Spark expressions and as flat arrays over a chunk of texts.

A word is a run of characters other than ASCII whitespace.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.workers import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split a text into an array of words. A null text gives an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words: word ``i`` is ``distinct[codes[i]]`` and belongs to text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_nonempty).dictionary_encode()
        doc_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            doc_indices,
            np.bincount(doc_indices, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def hash_tuples(columns: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Hash ``size`` tuples of 64-bit integers, given column by column, with the SplitMix64 finaliser."""
    state = np.zeros(size, np.uint64)
    for column in columns:
        state += column
        state += np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(30)
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(27)
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
