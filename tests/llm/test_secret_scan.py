import re

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    with_conflicting_columns,
)
from tillhouse.llm.forest import Forest
from tillhouse.llm.secret_examples import FINDINGS_SCHEMA, generate_training_findings
from tillhouse.llm.secret_features import CANDIDATE_PREFILTER, extract_features
from tillhouse.llm.secret_scan import find_secrets, fit_secret_filter, redact_secrets
from tillhouse.sources.inputs import literal_rows

# All values in this file are synthetic test data, not real credentials.
HEX = "9c41e07b5d2af8630be19d7c44a05f12e8b36d70"
SECRETS = {
    'ba token = "{}" ke': HEX,
    "é😀 password={} li": HEX[:18],
    "mo {} nu.": "AKIA" + "QWJZPRTMXKVBNHDC",
    "mysql://shop:{}@db.example/x": "t7Rq9vLm2Zx4",
}
NON_SECRETS = [
    f"fixed in commit {HEX}",
    "password = your_password_here",
    "api_key: ${SERVICE_KEY}",
    "token=xxxxxxxxxxxxxxxxxxxx",
    "order 4000123412341234 shipped",
    "see src/client/session/manager2024",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_filter(generate_training_findings(spark))


def test_exported_forest_matches_spark_ml_predictions(spark):
    features = np.random.default_rng(0).normal(size=(200, 3)).round(1)
    train_df = literal_rows(
        spark,
        [(list(x), float(x[0] * x[1] > x[2])) for x in features],
        "x array<double>, label double",
    )
    train_df = train_df.withColumn("features", array_to_vector("x"))
    model = RandomForestClassifier(numTrees=5, maxDepth=4, seed=1).fit(train_df)
    expected = [
        p
        for (p,) in model.transform(train_df)
        .select(vector_to_array("probability")[1])
        .collect()
    ]
    assert Forest.of(spark, model).probability(features) == pytest.approx(expected)


def test_held_out_findings_are_classified_accurately_and_pass_prefilter(spark, forest):
    findings = generate_training_findings(spark, 2_000, seed=1).collect()
    probabilities = forest.probability(
        np.array([extract_features(*finding[:4]) for finding in findings], float)
    )
    assert (
        np.mean((probabilities >= 0.5) == [finding.is_secret for finding in findings])
        > 0.98
    )
    assert all(re.search(CANDIDATE_PREFILTER, finding.text) for finding in findings)


def test_redacts_credentials_and_preserves_non_secrets(spark, forest):
    secret_texts = [template.format(value) for template, value in SECRETS.items()]
    redacted_texts = [template.format("[SECRET]") for template in SECRETS]
    rows = redact_secrets(
        make_documents(
            spark, [*secret_texts, "\n".join([LONG_TEXT, *secret_texts]), *NON_SECRETS]
        ),
        forest,
    ).collect()
    assert [row.text for row in rows] == [
        *redacted_texts,
        "\n".join([LONG_TEXT, *redacted_texts]),
        *NON_SECRETS,
    ]
    assert all(row.n_candidates >= 1 for row in rows)


def test_learns_to_classify_by_file_path_from_reviewed_findings(spark):
    text = f"token={HEX}"
    reviewed_findings = [
        (text, 6, len(text), path, path == ".env") for path in (".env", "tests/a.py")
    ] * 30
    invalid_findings = [
        (None, 0, 3, None, True),
        (text, 6, 999, "", False),
        (text, 6, 9, "", None),
    ]
    model = fit_secret_filter(
        literal_rows(spark, reviewed_findings + invalid_findings, FINDINGS_SCHEMA),
        depth=2,
    )
    files_df = literal_rows(
        spark, [(text, "app/.env"), (text, "tests/b.py")], "text string, file string"
    )
    env_file_prob, test_file_prob = (
        row.secrets[0].probability
        for row in find_secrets(files_df, model, "file", 0).collect()
    )
    assert env_file_prob > 0.5 > test_file_prob


def test_edge_case_rows_are_unchanged(forest, odd, nothing):
    rows = redact_secrets(
        with_conflicting_columns(odd, "secrets", "n_candidates"), forest, path="source"
    ).collect()
    assert [(*tuple(row)[:5], row.secrets) for row in rows] == [
        (*row, []) for row in EDGE_CASE_ROWS
    ]
    assert find_secrets(nothing, forest).count() == 0


def test_training_raises_without_labelled_findings(spark):
    with pytest.raises(ValueError, match="no labelled finding"):
        fit_secret_filter(literal_rows(spark, [], FINDINGS_SCHEMA))
