"""Word shingling, MinHash LSH banding, and selection of band and row counts for a target recall."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import Words, hash_tuples, sizes_to_offsets, concat_ranges

# The matching bands of two texts are stored as a bitmask in a single integer.
MAX_BANDS = 63


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes of all lowercased word shingles, and the shingle count of each text.

    A text with fewer than ``shingle_words`` words, including an empty text, produces one shingle.
    """
    words = Words.of(pc.utf8_lower(texts))
    padded_counts = np.maximum(words.counts, shingle_words)
    offsets = sizes_to_offsets(padded_counts)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    n_windows = len(padded) - shingle_words + 1
    hashes = hash_tuples(
        (padded[i : i + n_windows] for i in range(shingle_words)), n_windows
    )
    counts = padded_counts - shingle_words + 1
    return hashes[concat_ranges(offsets[:-1], counts)], counts


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, similarity: float, recall: float, max_hashes: int = 160
    ) -> "Banding":
        """Choose the most rows per band that reach ``recall`` at ``similarity``, to minimize false positives."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(max_hashes // rows, MAX_BANDS) + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity match in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per text. Each permutation is an affine map over 32-bit integers."""
        values = hashes.astype(np.uint32)
        offsets = sizes_to_offsets(counts)[:-1]
        seeds = hash_tuples(
            [np.arange(self.bands * self.rows, dtype=np.uint64)], self.bands * self.rows
        )
        minhashes = np.empty((len(seeds), len(counts)), np.uint64)
        permuted = np.empty_like(values)
        for row, (factor, shift) in enumerate(seeds.view(np.uint32).reshape(-1, 2)):
            np.multiply(values, factor | np.uint32(1), out=permuted)
            permuted += shift
            minhashes[row] = np.minimum.reduceat(permuted, offsets)
        band_ids = np.repeat(np.arange(self.bands, dtype=np.uint64), len(counts))
        bands = hash_tuples(
            [band_ids << np.uint64(32), *minhashes.reshape(self.rows, -1)],
            len(band_ids),
        )
        return bands.view(np.int64).reshape(self.bands, -1).T
