"""Training and inference for a conditional random field (CRF) span tagger.

Tokens are case-insensitive alphanumeric runs. A token's features are its word form, its stems (fixed-length
prefixes shorter than the token) and the word forms of the previous and next tokens.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import crf
from tillhouse.llm.words import hash_tuples, sizes_to_offsets, concat_ranges
from tillhouse.llm.workers import map_chunks, text_or_empty
from tillhouse.parallel import map_in_parallel

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
STEM_LENGTHS = (4, 5, 7)
N_FORMS = 1 + len(STEM_LENGTHS)
PASSAGE_TOKENS = 8

# L2 penalties for the current word, each stem, the previous word and the next word.
_PENALTIES = (0.02, *[0.2] * len(STEM_LENGTHS), 2.0, 2.0)
_BIAS_PENALTY, _COUPLING_PENALTY = 1e-4, 1.0


@cache
def _letter_codes() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalnum() else 0 for c in characters), np.uint32
    )


@dataclass(frozen=True)
class Tokens:
    """A batch of texts flattened into one token sequence, with an empty boundary token after each text.

    ``forms`` has one row of hashes for the word form and one per stem; 0 means absent. ``starts`` and ``ends`` are
    code point offsets into the concatenated texts, and ``origins`` holds the start offset of each text.
    """

    forms: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        strings = texts.to_pylist()
        text_offsets = sizes_to_offsets([len(text) + 1 for text in strings])
        char_codes = _letter_codes().take(
            np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.uint32)
        )
        boundaries = np.flatnonzero(np.diff(char_codes > 0, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        lengths = ends - starts
        offsets = sizes_to_offsets(lengths)[:-1]
        positions = concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
        char_hashes = hash_tuples(
            [positions << np.uint64(32) | char_codes[char_codes > 0]], len(positions)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(char_hashes))
        sizes = [lengths, *(np.where(lengths > size, size, 0) for size in STEM_LENGTHS)]
        # A distinct odd multiplier per form prevents a stem's hash from colliding with an identical whole word.
        forms = (prefix_sums[offsets + sizes] - prefix_sums[offsets]) * np.arange(
            1, 2 * N_FORMS, 2, dtype=np.uint64
        )[:, None]
        text_ends = text_offsets[1:] - 1
        insert_indices = np.searchsorted(starts, text_ends)
        text_indices = np.repeat(
            np.arange(len(strings)), np.diff(insert_indices, prepend=0) + 1
        )
        starts = np.insert(starts, insert_indices, text_ends)
        ends = np.insert(ends, insert_indices, text_ends)
        return cls(
            np.insert(forms, insert_indices, 0, axis=1),
            starts,
            ends,
            text_indices,
            text_offsets,
        )

    def spans(self, is_tagged: np.ndarray) -> pa.Array:
        """Merge consecutive tagged tokens into code point spans for each text."""
        boundaries = np.flatnonzero(np.diff(is_tagged, prepend=False))
        first = boundaries[::2]
        last = boundaries[1::2] - 1
        offsets = self.origins[self.owners[first]]
        spans = pa.StructArray.from_arrays(
            [self.starts[first] - offsets, self.ends[last] - offsets], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.owners[first], np.arange(len(self.origins))), spans
        )

    def tags(self, spans: pa.Array) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap any of their text's ``spans``."""
        is_tagged = np.zeros(len(self.starts), bool)
        for offset, next_offset, text_spans in zip(
            self.origins, self.origins[1:], spans.to_pylist()
        ):
            for span in text_spans or ():
                first = np.searchsorted(
                    self.ends, offset + max(span["start"], 0), "right"
                )
                is_tagged[
                    first : np.searchsorted(
                        self.starts, min(offset + span["end"], next_offset)
                    )
                ] = True
        return is_tagged & (self.forms[0] != 0)


def _apply_feature_templates(forms: np.ndarray) -> np.ndarray:
    return np.vstack([forms, np.roll(forms[0], 1), np.roll(forms[0], -1)])


def lookup_positions(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``keys``, or -1 if it is missing. ``keys`` must be unique."""
    return pd.Index(keys).get_indexer(hashes.ravel()).reshape(hashes.shape)


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF that stores the feature hashes and their weights for each feature template."""

    keys: list[np.ndarray]
    weights: list[np.ndarray]
    bias: float
    coupling: float

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the marginal probability that each token is inside a span."""
        emission = np.where(tokens.forms[0] != 0, self.bias, -np.inf)
        for keys, weights, hashes in zip(
            self.keys, self.weights, _apply_feature_templates(tokens.forms)
        ):
            emission += np.append(weights, 0.0)[lookup_positions(keys, hashes)]
        return crf.forward_backward(emission, self.coupling).inside


def _split_into_passages(
    labelled_docs: DataFrame, stratum: str, positive_forms: np.ndarray
) -> DataFrame:
    """Split texts into short passages and return those in ``stratum``, each with a uniform sampling key ``draw``.

    A passage is ``tagged`` if it overlaps a span. Otherwise it is ``suspect`` (a hard negative) if it contains any of
    ``positive_forms``, and ``plain`` if not.
    """

    def split_batch(batch: pa.RecordBatch) -> list:
        tokens = Tokens.of(batch["text"])
        tags = tokens.tags(batch["spans"])
        features = _apply_feature_templates(tokens.forms)
        counts = np.bincount(tokens.owners)
        positions = concat_ranges(np.zeros_like(counts), counts)
        starts = np.flatnonzero(positions % PASSAGE_TOKENS == 0)
        sizes = np.diff(starts, append=len(positions))
        has_positive_form = np.logical_or.reduceat(
            (lookup_positions(positive_forms, tokens.forms) >= 0).any(axis=0), starts
        )
        in_stratum = (
            np.select(
                [np.logical_or.reduceat(tags, starts), has_positive_form],
                ["tagged", "suspect"],
                "plain",
            )
            == stratum
        )
        starts = starts[in_stratum]
        sizes = sizes[in_stratum]
        seeds = batch["seed"].to_numpy()[tokens.owners[starts]]
        token_indices = concat_ranges(starts, sizes)
        offsets = sizes_to_offsets(sizes)
        return [
            hash_tuples(
                [seeds.view(np.uint64), positions[starts].view(np.uint64)], len(starts)
            )
            / 2.0**64,
            pa.ListArray.from_arrays(
                offsets * len(features),
                features[:, token_indices].T.ravel().view(np.int64),
            ),
            pa.ListArray.from_arrays(offsets, tags[token_indices]),
        ]

    spans = F.filter("spans", lambda span: span["start"] < span["end"]).alias("spans")
    texts = labelled_docs.select(
        text_or_empty().alias("text"), spans, F.xxhash64("text").alias("seed")
    )
    return map_chunks(
        texts, split_batch, "draw double, features array<bigint>, tags array<boolean>"
    )


def _sample_passages(
    passages: DataFrame, max_passages: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample up to ``max_passages`` passages and return their features, tags and inverse probability weights."""
    sample = passages.orderBy("draw", "tags").limit(max_passages).toArrow()
    sampling_rate = (
        sample["draw"].to_numpy().max() if len(sample) == max_passages else 1.0
    )
    features, tags = (sample[name].combine_chunks() for name in ("features", "tags"))
    ends = np.cumsum(tags.value_lengths().to_numpy(), dtype=np.int64)
    features = (
        features.flatten().to_numpy().view(np.uint64).reshape(-1, len(_PENALTIES)).T
    )
    features = np.insert(features, ends, 0, axis=1)
    tags = np.insert(tags.flatten().to_numpy(zero_copy_only=False), ends, False)
    return features, tags, (features[0] != 0) / sampling_rate


def fit_tagger(labelled_docs: DataFrame, max_passages: int = 10_000) -> SpanTagger:
    """Train a tagger on ``text`` and ``spans``, the end-exclusive code point ranges that mark the positive tokens.

    Uses a stratified sample, weighted to represent the full dataset, with at most ``max_passages`` passages from each
    of three strata: positives, hard negatives that resemble them, and the rest. Only features of positive tokens get a
    weight, so ``max_passages`` also bounds the model size. If there are no spans, the returned tagger tags nothing.
    """
    positives = _sample_passages(
        _split_into_passages(labelled_docs, "tagged", np.empty(0, np.uint64)),
        max_passages,
    )
    keys = [np.setdiff1d(hashes[positives[1]], np.uint64(0)) for hashes in positives[0]]
    if not positives[1].any():
        return SpanTagger([], [], -np.inf, 0.0)
    positive_forms = np.unique(np.concatenate(keys[:N_FORMS]))
    negatives = map_in_parallel(
        labelled_docs.sparkSession,
        lambda stratum: _sample_passages(
            _split_into_passages(labelled_docs, stratum, positive_forms), max_passages
        ),
        ["suspect", "plain"],
    )
    hashes, tags, sample_weights = (
        np.concatenate(parts, axis=-1) for parts in zip(positives, *negatives)
    )
    sizes = [len(vocabulary) for vocabulary in keys]
    offsets = sizes_to_offsets(sizes)
    positions = np.array(
        [lookup_positions(vocabulary, row) for vocabulary, row in zip(keys, hashes)]
    )
    features = np.where(positions >= 0, positions + offsets[:-1, None], -1)
    penalty = np.append(
        np.repeat(_PENALTIES, sizes), [_BIAS_PENALTY, _COUPLING_PENALTY]
    )
    *weights, (bias, coupling) = np.split(
        crf.fit(features, tags.astype(float), sample_weights, penalty), offsets[1:]
    )
    return SpanTagger(keys, weights, bias, coupling)
