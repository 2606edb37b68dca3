"""FracMinHash sketches of word shingles (Irber et al., 2022), using only Spark expressions.

A sketch contains every shingle hash in the lowest ``1 / scale`` of the hash range. Sampling is therefore consistent
across texts, sketch size grows with text length, and a short text can be detected inside a longer one. A text with
no hash in that range falls back to its minimum hash, so that short texts do not all get the same empty sketch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import split_words
from tillhouse.llm.workers import let

SHINGLE_WORDS = 5
SCALE = 8

_MAX_HASH = 2**63 - 1


def _sample_hashes(hashes: Column, scale: int) -> Column:
    def filter_by_threshold(values: Column) -> Column:
        threshold_expr = F.greatest(F.array_min(values), F.lit(_MAX_HASH // scale))
        return let(
            threshold_expr,
            lambda threshold: F.filter(values, lambda value: value <= threshold),
        )

    return F.sort_array(F.array_distinct(let(hashes, filter_by_threshold)))


def sketch(
    text: Column | str, scale: int = SCALE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Return a text's sampled shingle hashes, sorted. Case-sensitive, but ignores the type and amount of whitespace.

    A text with fewer than ``shingle_size`` words, including empty or null text, is treated as a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, start + i) for i in range(shingle_size))
            ).bitwiseAND(_MAX_HASH)

        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_size, F.lit(0))),
            hash_shingle_at,
        )

    return _sample_hashes(
        let(
            F.transform(split_words(text), lambda word: F.xxhash64(word)), hash_shingles
        ),
        scale,
    )


def merge_sketches(*sketches: Column | str, scale: int = SCALE) -> Column:
    """Merge sketches into a single sketch of the union of their texts' shingles."""
    return _sample_hashes(F.concat(*sketches), scale)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles also in ``reference``, regardless of the texts' relative sizes."""
    return F.size(F.array_intersect(query, reference)) / F.size(query)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their sketches."""
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def with_sketch(
    docs_df: DataFrame,
    text_col: str = "text",
    output_col: str = "sketch",
    scale: int = SCALE,
) -> DataFrame:
    """Add the sketch of ``text_col`` as ``output_col``, replacing any existing column of that name.

    Identical texts get identical sketches, and null is treated as empty text. Keeps all rows and does not shuffle.
    """
    return docs_df.withColumn(output_col, sketch(text_col, scale))
