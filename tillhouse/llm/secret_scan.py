"""Secret scanning: broad regexes find candidates, and a random forest filters out false positives."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.forest import Forest
from tillhouse.llm.redaction import redact
from tillhouse.llm.secret_features import (
    CANDIDATE_PREFILTER,
    candidates,
    extract_features,
)
from tillhouse.llm.workers import annotate, text_or_empty
from tillhouse.sources.scratch import materialize, scratch_scope

MIN_PROBABILITY = 0.5


def with_finding_features(findings: DataFrame) -> DataFrame:
    """Add a ``features`` column computed from each finding's ``text``, ``start``, ``end`` and ``path``."""

    def compute_features(*columns: pa.Array) -> list[list]:
        return [
            [
                list(map(float, extract_features(*row)))
                for row in zip(*(column.to_pylist() for column in columns))
            ]
        ]

    return annotate(
        findings,
        compute_features,
        "features array<double>",
        F.col("start"),
        F.col("end"),
        text_or_empty("path"),
    )


def fit_secret_filter(
    findings: DataFrame,
    max_findings: int = 50_000,
    n_trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> Forest:
    """Train a random forest on findings with context ``text``, ``start``, ``end``, ``path`` and ``is_secret``.

    Samples at most ``max_findings`` rows by hash. Findings with a null label or an invalid span are ignored.
    Raises ``ValueError`` if none remain.
    """
    columns = ["text", "start", "end", "path", "is_secret"]
    valid_findings = findings.dropna(subset="is_secret").where(
        "0 <= start AND start < end AND end <= length(text)"
    )
    sample = with_finding_features(
        valid_findings.select(columns).orderBy(F.xxhash64(*columns)).limit(max_findings)
    )
    with scratch_scope(findings.sparkSession):
        examples = materialize(
            sample.select("features", F.col("is_secret").cast("double").alias("label"))
        )
        if examples.isEmpty():
            raise ValueError("There is no labelled finding to learn from")
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        model = classifier.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
    return Forest.of(findings.sparkSession, model)


def find_secrets(
    docs: DataFrame,
    forest: Forest,
    path: str | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add ``n_candidates`` and the detected ``secrets``, each with ``start``, ``end`` and ``probability``.

    ``path`` names the column holding each document's source path. Offsets are code points into the full text, end
    exclusive. Requires no shuffle. Null or empty text has no candidates, a null path is treated as empty, and duplicate
    rows get identical findings. Empty input produces empty output, and existing output columns are overwritten.
    """

    def scan_batch(texts: pa.Array, paths: pa.Array) -> list:
        counts = np.zeros(len(texts), np.int64)
        secrets = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, CANDIDATE_PREFILTER).to_numpy(
                zero_copy_only=False
            )
        ):
            text, source_path = texts[row].as_py(), paths[row].as_py()
            if spans := list(candidates(text)):
                probabilities = forest.probability(
                    np.array(
                        [extract_features(text, *span, source_path) for span in spans],
                        float,
                    )
                )
                counts[row] = len(spans)
                secrets[row] = [
                    ("secret", *span, p)
                    for span, p in zip(spans, probabilities)
                    if p >= min_probability
                ]
        return [counts, secrets]

    schema = "n_candidates bigint, secrets array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
    return annotate(
        docs,
        scan_batch,
        schema,
        text_or_empty(F.col(path).cast("string")) if path else F.lit(""),
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path: str | None = None
) -> DataFrame:
    """Run ``find_secrets`` and replace each secret in ``text`` with ``[SECRET]``. Null text stays null."""
    return find_secrets(docs, forest, path).withColumn(
        "text", redact("text", "secrets")
    )
