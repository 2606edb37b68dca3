"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF).

The CRF trains on token labels. When only document labels exist, ``label_spans`` derives weak labels: it marks tokens
in toxic documents whose spelling or stem is significantly overrepresented in toxic documents. A document's score is
a logistic function of its soft count of toxic tokens, computed from the marginals, and of their density.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.crf import minimize
from tillhouse.llm.span_tagger import (
    N_FORMS,
    SPANS_TYPE,
    SpanTagger,
    Tokens,
    fit_tagger,
    lookup_positions,
)
from tillhouse.llm.words import hash_tuples
from tillhouse.llm.workers import annotate, map_chunks, text_or_empty
from tillhouse.sources.scratch import materialize, scratch_scope

REJECTION_THRESHOLD = 0.3

# Priors: one form in a thousand is a toxicity cue, and 95% of the documents that contain a cue are toxic.
_CUE_PRIOR, _CUE_PRECISION = 1e-3, 0.95
_HIGH_CONFIDENCE_LOG_ODDS = 5.0
# Regardless of term frequency, at least two of the documents containing a cue, and at least this share, must be toxic.
_MIN_TOXIC_SHARE = 0.5
_FORM_COUNTS_SCHEMA = (
    "form bigint, documents double, toxic double, weight double, toxic_weight double"
)
# The marginal at which a token adds 0.5 to the soft count. With a plain sum, tiny marginals would accumulate in any
# long text, and training texts would look cleaner than unseen ones.
_HALF_COUNT = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    tagger: SpanTagger
    score_weights: tuple[float, ...]


def _count_forms(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the document count and weight of each spelling and stem in a chunk, overall and for toxic documents.

    A document's weight grows with the form's term frequency, but only logarithmically because words are bursty.
    Duplicate bigrams within a document, such as those in a repeated line, count once.
    """
    tokens = Tokens.of(batch["text"])
    spellings = tokens.forms[0]
    bigram_hashes = hash_tuples(
        [tokens.owners.view(np.uint64), np.roll(spellings, 1), spellings],
        len(spellings),
    )
    is_first = ~pd.Index(bigram_hashes).duplicated()
    codes, forms = pd.factorize(tokens.forms[:, is_first].ravel())
    doc_form_keys, term_counts = np.unique(
        np.tile(tokens.owners[is_first], N_FORMS) * len(forms) + codes,
        return_counts=True,
    )
    doc_indices, codes = np.divmod(doc_form_keys, len(forms))
    toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
    weight = 1 + np.log(term_counts)
    sums = [
        np.bincount(codes, values)
        for values in (np.ones(len(codes)), toxic, weight, weight * toxic)
    ]
    return [forms.view(np.int64), *sums]


def _find_toxicity_cues(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the forms more likely to be toxicity cues than independent of it, and their high-confidence subset."""
    text_length = F.length("text")
    toxic_chars, total_chars = sample.agg(
        F.sum(F.when(F.col("toxic"), text_length)), F.sum(text_length)
    ).first()
    base_rate = ((toxic_chars or 0) + 1) / ((total_chars or 0) + 2)
    log_odds = (
        F.sum("toxic_weight") * math.log(_CUE_PRECISION / base_rate)
        + F.sum(F.col("weight") - F.col("toxic_weight"))
        * math.log((1 - _CUE_PRECISION) / (1 - base_rate))
        + math.log(_CUE_PRIOR)
    )
    has_support = (F.sum("toxic") > 1) & (
        F.sum("toxic") >= _MIN_TOXIC_SHARE * F.sum("documents")
    )
    counts = map_chunks(sample, _count_forms, _FORM_COUNTS_SCHEMA)
    form_scores = counts.groupBy("form").agg(
        log_odds.alias("log_odds"), has_support.alias("shared")
    )
    cues = form_scores.where("form <> 0 AND shared AND log_odds > 0").toArrow()
    forms = cues["form"].to_numpy().view(np.uint64)
    return forms, forms[cues["log_odds"].to_numpy() > _HIGH_CONFIDENCE_LOG_ODDS]


def label_spans(sample: DataFrame) -> DataFrame:
    """Add weakly labelled ``spans`` to a bounded sample of ``text`` and ``toxic``, marking cues in toxic texts only.

    A high-confidence cue already explains a text's label, so weaker cues are marked only in texts without one.
    """
    cues = _find_toxicity_cues(sample)

    def find_cue_spans(texts: pa.Array, toxic: pa.Array) -> list[pa.Array]:
        tokens = Tokens.of(texts)
        is_cue, is_confident_cue = (
            (lookup_positions(forms, tokens.forms) >= 0).any(axis=0) for forms in cues
        )
        cue_mask = np.where(
            np.bincount(tokens.owners, is_confident_cue)[tokens.owners] > 0,
            is_confident_cue,
            is_cue,
        )
        return [
            tokens.spans(cue_mask & toxic.to_numpy(zero_copy_only=False)[tokens.owners])
        ]

    return annotate(sample, find_cue_spans, f"spans {SPANS_TYPE}", F.col("toxic"))


def tag_spans(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``n_tokens``, a soft count of ``toxic_tokens``, and the ``spans`` of tokens with a marginal above 0.5."""

    def tag_texts(texts: pa.Array) -> list:
        tokens = Tokens.of(texts)
        marginals = tagger.marginals(tokens)
        # Cast to float32 to drop rounding noise that depends on a text's position in its chunk.
        soft_count = np.bincount(
            tokens.owners, marginals**2 / (marginals**2 + _HALF_COUNT**2)
        ).astype(np.float32)
        return [
            np.bincount(tokens.owners) - 1,
            soft_count,
            tokens.spans(marginals > 0.5),
        ]

    return annotate(
        docs,
        tag_texts,
        f"n_tokens bigint, toxic_tokens float, spans {SPANS_TYPE}",
        chunk_bytes=1 << 18,
    )


def _score_features() -> list[Column]:
    return [
        F.lit(1.0),
        F.log1p("toxic_tokens"),
        F.log1p(1000 * F.col("toxic_tokens") / (F.col("n_tokens") + 100)),
    ]


def _fit_score_weights(tagged: DataFrame) -> tuple[float, ...]:
    """Fit a ridge logistic regression on the score features, with a prior of "clean unless tokens are tagged"."""
    rows = np.array(
        sorted(
            tagged.select(F.col("toxic").cast("double"), *_score_features()).collect()
        )
    ).reshape(-1, 4)
    labels = rows[:, 0]
    features = rows[:, 1:]
    prior = np.array([-4.0, 6.0, 0.0])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logit, delta = features @ weights, weights - prior
        loss = np.logaddexp(0, logit).sum() - labels @ logit + delta @ delta / 20
        return (
            loss,
            features.T @ (np.exp(-np.logaddexp(0, -logit)) - labels) + delta / 10,
        )

    return tuple(minimize(objective, prior).tolist())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> ToxicityModel:
    """Train a toxicity model on the texts in ``docs``, using ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_documents`` labelled documents are sampled by a hash of their id. Null ids and labels are ignored.
    Documents are deduplicated by id and by text, and count as toxic if any duplicate is labelled toxic. A model
    trained without toxic documents scores every text as clean.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            deduplicated.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        tagger = fit_tagger(materialize(label_spans(sample)))
        return ToxicityModel(tagger, _fit_score_weights(tag_spans(sample, tagger)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``tag_spans`` columns to every row, without a shuffle.

    The score depends only on the text, which is never truncated. A null or empty text has no spans and the lowest
    score. Duplicate rows get the same score, and empty input gives empty output. Output columns replace input columns
    of the same name.
    """
    logit = sum(
        weight * feature
        for weight, feature in zip(model.score_weights, _score_features())
    )
    return tag_spans(docs, model.tagger).withColumn("score", 1 / (1 + F.exp(-logit)))
