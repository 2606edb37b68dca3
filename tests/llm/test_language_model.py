import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import language_model
from tillhouse.llm.count_tables import CountTables
from tillhouse.llm.jobs import language_model_scores
from tillhouse.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
    fit_language_model,
    score_texts,
)


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def ngrams(text: str | None, order: int) -> list[tuple]:
    padded = ["start"] * (order - 1) + tokens(text)
    return list(zip(*(padded[n:] for n in range(order))))


class ReferenceModel:
    """In-memory reference implementation of the modified Kneser-Ney language model."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in ngrams(text, order))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter()
            for ngram, count in self.counts[n + 1].items():
                self.counts[n][ngram[1:]] += count if ngram[1] == "start" else 1
        self.taken = {}
        self.total = defaultdict(int)
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            self.taken[n] = (
                0,
                *estimate_discounts(
                    *(list(counts.values()).count(k) for k in (1, 2, 3, 4))
                ),
            )
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.taken[n][min(count, 3)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.total[context]:
            return lower_order_prob
        return (
            count
            - self.taken[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_order_prob
        ) / self.total[context]

    def scores(self, text: str | None) -> tuple:
        unigram_counts = [self.words[token] for token in tokens(text)]
        train_tokens = self.words.total()
        base_score = sum(
            math.log10((count + 0.5) / (train_tokens + 0.5 * (len(self.words) + 1)))
            for count in unigram_counts
        )
        score = sum(
            math.log10(self.probability(ngram)) for ngram in ngrams(text, self.order)
        )
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            train_tokens,
            base_score,
            score,
        )


def assert_scores_match(scored_df, reference: ReferenceModel) -> None:
    for row in scored_df.collect():
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
            row.score,
        ) == pytest.approx(reference.scores(row.text))


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 25, 10, 5) == pytest.approx((2 / 3, 1.2, 5 / 3))
    assert (
        estimate_discounts(3, 0, 0, 0)
        == estimate_discounts(10, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_reference_probabilities_sum_to_one_for_any_context():
    reference = ReferenceModel(
        [generate_text(n, 80, syllables=2) for n in range(30)], 3
    )
    for context in [
        ("start", "start"),
        ("start", b"ba"),
        (b"ba", b"ke"),
        (b"new", b"ke"),
        (b"new", b"new"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, b"new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    texts = [generate_text(n, 80, syllables=2) for n in range(60)]
    model = fit_language_model(make_documents(spark, texts), order, shard_bytes=5_000)
    assert model.tables.shards > 3
    scored_df = score_texts(
        make_documents(
            spark,
            [texts[0], texts[1].upper(), generate_text(100, 50), "never seen", None],
        ),
        model,
    )
    assert_scores_match(scored_df, ReferenceModel(texts, order))


def test_model_trains_reloads_and_scores_on_edge_case_rows(spark, odd, tmp_path):
    model_dir = str(tmp_path / "a model")
    fit_language_model(
        with_conflicting_columns(odd, "table", "shard"), folder=model_dir
    )
    scored_df = score_texts(
        with_conflicting_columns(odd, "score", "n_tokens"),
        LanguageModel.load(spark, model_dir),
    )
    assert scored_df.count() == len(EDGE_CASE_ROWS)
    assert_scores_match(
        scored_df, ReferenceModel([row[1] for row in EDGE_CASE_ROWS], 2)
    )
    with pytest.raises(FileExistsError):
        fit_language_model(odd, folder=model_dir)


def test_model_in_unmounted_directory_is_copied_to_executors(spark, monkeypatch):
    class UnmountedTables(CountTables):
        _mounted_at = None

    monkeypatch.setattr(language_model, "CountTables", UnmountedTables)
    texts = [generate_text(n, 80, syllables=2) for n in range(20)]
    model = fit_language_model(make_documents(spark, texts), shard_bytes=5_000)
    assert model.tables.files and all(
        Path(SparkFiles.get(name)).exists() for name in model.tables.files
    )
    assert_scores_match(
        score_texts(make_documents(spark, [texts[0], "never seen"]), model),
        ReferenceModel(texts, 2),
    )


def test_model_trained_on_empty_input_assigns_probability_one(spark, nothing):
    model = fit_language_model(nothing)
    assert_scores_match(
        score_texts(make_documents(spark, ["a b", None]), model), ReferenceModel([], 2)
    )
    assert score_texts(nothing, model).count() == 0


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample):
    held_out_df = language_model_scores(spark, sample).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
