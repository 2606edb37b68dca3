"""Five-stage pipeline from raw documents to packed training sequences. Each stage consumes the previous stage's full output.

Every stage takes a SparkSession, the documents and the corpus directory. All but the last preserve the input columns,
including extra ones. Each handles nulls in any column, empty and very long texts, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.jobs import plan_standard_mix, train_toxicity
from tillhouse.llm.mixing import apply_mix
from tillhouse.llm.packing import pack
from tillhouse.llm.secret_examples import generate_training_findings
from tillhouse.llm.secret_scan import fit_secret_filter, redact_secrets
from tillhouse.llm.tables import read_corpus
from tillhouse.llm.tokens import tokenize_and_split
from tillhouse.llm.toxicity import REJECTION_THRESHOLD, score_toxicity
from tillhouse.llm.workers import columns_except
from tillhouse.sources.scratch import materialize


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all non-text columns in ``rest`` so operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        "source",
        F.struct(*columns_except(docs, ["text"])).alias("rest"),
    )


def _unnest_extra_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("text", "rest.*").select(*columns_except(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a toxicity model trained on the corpus labels. Null and empty texts are kept."""
    scored_df = score_toxicity(_nest_extra_columns(docs), train_toxicity(spark, sf_dir))
    return _unnest_extra_columns(
        scored_df.where(F.col("score") < REJECTION_THRESHOLD), docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster. Identical rows and texts with no words count as duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped; clean rows are unchanged."""
    redacted_df = redact_secrets(
        _nest_extra_columns(docs),
        fit_secret_filter(generate_training_findings(spark)),
        path="source",
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("rest.n_chars")
    )
    return _unnest_extra_columns(
        redacted_df.withColumn("rest", F.col("rest").withField("n_chars", n_chars)),
        docs,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight into shuffled shards. Rows appear at most three times; rows with no words are dropped."""
    nested_df = _nest_extra_columns(docs)
    return _unnest_extra_columns(
        apply_mix(nested_df, plan_standard_mix(nested_df)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, sequence ID and offset within the sequence for each piece of each row, including duplicates."""
    return pack(tokenize_and_split(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
