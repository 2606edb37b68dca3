"""Interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) and perplexity scoring.

Texts are tokenized into ASCII-lowercased words plus an end token. N-grams are identified by a 64-bit hash and are
never pruned. The model stores counts rather than probabilities, so training never joins n-grams to their contexts and
frequent contexts do not become hot keys. The model tables are:

- ``words``: token frequencies. N-grams refer to each token by its id in this table, which is much more compact than
  a hash;
- ``grams<n>``: raw counts at the highest order, and continuation counts (distinct preceding tokens) at lower orders;
- ``contexts<n>``: the sum of those counts per context, and how many of them are 1, 2, and 3 or more;
- ``totals<n>``: per order (0 for words), the number of entries, their total count, and the counts of counts 1 to 4.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.count_tables import BLOCK_DDL, Counts, CountTables
from tillhouse.llm.words import Words, sizes_to_offsets, concat_ranges
from tillhouse.llm.workers import annotate, map_chunks, text_or_empty
from tillhouse.sources.files import create_file, exists, qualify_path, read_text
from tillhouse.sources.scratch import new_output_folder

ORDER = 2
# Used when an order has too little data to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_END_HASH = np.uint64(0)
# Id 0 pads the start of a text, id 1 is the unknown token, and vocabulary ids start at 2.
_START = np.uint64(0)
_NO_KEY = np.empty((0, 1), np.uint64)
_CHUNK_BYTES = 3 << 20
_MANIFEST = "model.json"


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes, as keys for the ``words`` table, and the token count of each text."""
    words = Words.of(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes(), np.cumsum(words.counts), _END_HASH)[None],
        words.counts + 1,
    )


def _build_ngrams(word_ids: np.ndarray, n_tokens: np.ndarray, order: int) -> np.ndarray:
    """Return a matrix with one column per token, holding the n-gram that ends at that token."""
    positions = concat_ranges(
        sizes_to_offsets(n_tokens + order - 1)[:-1] + order - 1, n_tokens
    )
    padded = np.full(positions[-1] + 1, _START)
    padded[positions] = word_ids + 1
    return np.array([padded[positions - lag] for lag in reversed(range(order))])


def _count_words(tables: CountTables, batch: pa.RecordBatch) -> list[pa.Array]:
    tokens, _ = _hash_tokens(batch["text"])
    return tables.blocks([Counts("words", tokens, np.ones_like(tokens))]).columns


def _count_ngrams(
    tables: CountTables, order: int, batch: pa.RecordBatch
) -> list[pa.Array]:
    tokens, n_tokens = _hash_tokens(batch["text"])
    ngrams = _build_ngrams(tables.look_up("words", tokens)[0], n_tokens, order)
    return tables.blocks(
        [Counts(f"grams{order}", ngrams, np.ones_like(tokens))]
    ).columns


def _derive_counts(shard: Counts) -> Iterator[Counts]:
    """Yield a completed shard's contributions to the totals, context counts and next lower order."""
    if not shard.table.startswith(("grams", "words")):
        return
    count = shard.values[0]
    order = 0 if shard.table == "words" else len(shard.keys)
    totals = [
        len(count),
        count.sum(),
        *(np.count_nonzero(count == n) for n in (1, 2, 3, 4)),
    ]
    yield Counts(f"totals{order}", _NO_KEY, np.array(totals, np.uint64)[:, None])
    if order > 0:
        yield Counts(
            f"contexts{order}",
            shard.keys[:-1],
            np.array([count, count == 1, count == 2, count > 2]),
        )
    if order > 1:
        # N-grams at the start of a text have no preceding token, so they keep their raw count.
        continuations = np.where(shard.keys[1] == _START, count, np.uint64(1))
        yield Counts(f"grams{order - 1}", shard.keys[1:], continuations[None])


def estimate_discounts(n1: float, n2: float, n3: float, n4: float) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2, and 3 or more from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class LanguageModel:
    """Handle to a persisted n-gram model."""

    tables: CountTables
    order: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        manifest = json.loads(read_text(spark, f"{folder}/{_MANIFEST}"))
        tables = CountTables(
            qualify_path(spark, folder), manifest["shards"], manifest["label"]
        )
        return cls(tables.with_files(spark, manifest["files"]), manifest["order"])

    def _totals(self, order: int) -> np.ndarray:
        return self.tables.look_up(f"totals{order}", _NO_KEY, 6)[1:, 0]

    def score_chunk(self, texts: pa.Array) -> list[np.ndarray]:
        tokens, n_tokens = _hash_tokens(texts)
        word_ids, word_counts = self.tables.look_up("words", tokens)
        ngrams = _build_ngrams(word_ids, n_tokens, self.order)
        vocab_size, train_tokens = self._totals(0)[:2]
        probability = np.full(len(word_counts), 1 / (vocab_size + 1))
        for order in range(1, self.order + 1):
            discounts = np.array([0, *estimate_discounts(*self._totals(order)[2:])])
            _, count = self.tables.look_up(f"grams{order}", ngrams[-order:])
            _, total, *counts_of_counts = self.tables.look_up(
                f"contexts{order}", ngrams[-order:-1], 4
            )
            backoff_mass = sum(
                discount * n_types
                for discount, n_types in zip(discounts[1:], counts_of_counts)
            )
            mass = (
                count
                - discounts[np.minimum(count, 3).astype(np.intp)]
                + backoff_mass * probability
            )
            np.divide(mass, total, out=probability, where=total > 0)
        base_probability = (word_counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        per_token = [
            (word_counts > 0).astype(np.int64),
            np.log10(base_probability),
            np.log10(probability),
        ]
        n_known, base_score, score = (
            np.add.reduceat(values, sizes_to_offsets(n_tokens)[:-1])
            for values in per_token
        )
        return [
            n_tokens,
            n_known,
            np.full(len(texts), int(train_tokens)),
            base_score,
            score,
        ]


def fit_language_model(
    docs: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    shard_bytes: int = 6 << 20,
) -> LanguageModel:
    """Count all n-grams and write the model to ``folder``, a new directory on storage shared by the executors.

    Words are counted first, then n-grams. Using one shard per ``shard_bytes`` of text bounds task memory. Null text
    is treated as empty, and duplicate rows are counted each time they occur. A model trained on empty input contains
    only the unknown token, with probability 1.
    """
    spark = docs.sparkSession
    folder = folder or new_output_folder(spark, "language-model")
    if exists(spark, folder):
        raise FileExistsError(folder)
    texts = docs.select(text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    tables = CountTables(
        qualify_path(spark, folder), math.ceil(total_bytes / shard_bytes)
    )
    word_counts = map_chunks(
        texts, partial(_count_words, tables), BLOCK_DDL, _CHUNK_BYTES
    )
    tables = tables.store(word_counts, _derive_counts, depth=1)
    ngram_counts = map_chunks(
        texts, partial(_count_ngrams, tables, order), BLOCK_DDL, _CHUNK_BYTES
    )
    tables = tables.store(ngram_counts, _derive_counts, depth=order)
    manifest = {
        "order": order,
        "shards": tables.shards,
        "label": tables.label,
        "files": sorted(tables.files),
    }
    create_file(spark, f"{folder}/{_MANIFEST}", json.dumps(manifest).encode())
    return LanguageModel(tables, order)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the log10 probability (``score``) and ``perplexity`` of each full text, without a shuffle.

    ``base_score`` is the log10 probability under a baseline unigram model with add-0.5 smoothing. ``n_tokens``,
    ``n_known`` and ``train_tokens`` count the text's tokens, its in-vocabulary tokens, and all training tokens.

    Null or empty text is scored as a single end token. Duplicate rows get identical scores, and empty input produces
    empty output. Input columns with the same name as an output column are overwritten.
    """
    schema = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scored = annotate(docs, model.score_chunk, schema, chunk_bytes=_CHUNK_BYTES)
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
