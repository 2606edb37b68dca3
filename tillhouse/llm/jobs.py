"""Jobs that run each text operator over a full corpus directory with production settings."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat import format_conversations
from tillhouse.llm.fingerprints import with_sketch
from tillhouse.llm.jaccard import jaccard_join
from tillhouse.llm.language_model import ORDER, fit_language_model, score_texts
from tillhouse.llm.mixing import measure_documents, plan_mix, collect_source_sizes
from tillhouse.llm.packing import pack
from tillhouse.llm.personal_data import KINDS, find_personal_data
from tillhouse.llm.quality import clean_documents
from tillhouse.llm.secret_examples import generate_training_findings
from tillhouse.llm.secret_scan import find_secrets, fit_secret_filter
from tillhouse.llm.tables import in_fold, read_corpus
from tillhouse.llm.tokens import tokenize_and_split
from tillhouse.llm.toxicity import (
    REJECTION_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)

# (number of folds, fold held out from training)
TOXICITY_HOLDOUT = (4, 2)
LANGUAGE_MODEL_HOLDOUT = (5, 1)
# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def train_toxicity(spark: SparkSession, source: str) -> ToxicityModel:
    """Fit the toxicity model on the corpus labels, excluding the 25% holdout."""
    labels = read_corpus(spark, source, "labels").where(~in_fold(*TOXICITY_HOLDOUT))
    return fit_toxicity(read_corpus(spark, source), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity and return the offsets of toxic words."""
    scored = score_toxicity(read_corpus(spark, source), train_toxicity(spark, source))
    predicted = (F.col("score") >= REJECTION_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        predicted,
        "spans",
    )


def language_model_scores(
    spark: SparkSession, source: str, order: int = ORDER
) -> DataFrame:
    """Score each document with a Kneser-Ney model trained on the corpus, excluding the 20% holdout."""
    docs = read_corpus(spark, source).withColumn(
        "held_out", in_fold(*LANGUAGE_MODEL_HOLDOUT)
    )
    scored = score_texts(docs, fit_language_model(docs.where("NOT held_out"), order))
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scored.select("doc_id", "held_out", *metric_columns)


def document_sketches(spark: SparkSession, source: str) -> DataFrame:
    """Compute a sketch of each document for estimating its containment in other documents."""
    return with_sketch(read_corpus(spark, source)).select("doc_id", "sketch")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Clean each document line by line and report quality metrics, the fraction removed and whether it is kept."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return clean_documents(read_corpus(spark, source)).selectExpr(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "lost_share",
        "bigint(length(clean_text)) AS clean_chars",
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of candidate credentials and the locations of likely secrets in each document."""
    findings = find_secrets(
        read_corpus(spark, source),
        fit_secret_filter(generate_training_findings(spark)),
        path="source",
    )
    return findings.selectExpr(
        "doc_id", "n_candidates", "bigint(size(secrets)) AS n_secrets", "secrets"
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text, with the spans included in the loss."""
    return format_conversations(read_corpus(spark, source, "conversations"))


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into training sequences and report the position and checksum of each piece."""
    pieces = tokenize_and_split(read_corpus(spark, source))
    return pack(
        pieces.select(
            "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        )
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix the same size as the corpus, weighting sources by ``SOURCE_WEIGHTS``."""
    doc_sizes = measure_documents(docs)
    return plan_mix(
        doc_sizes, dict(zip(collect_source_sizes(doc_sizes), cycle(SOURCE_WEIGHTS)))
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    columns = ["doc_id", "size", "source_size", "target"]
    samples_by_doc = plan_standard_mix(read_corpus(spark, source)).groupBy(
        "rank", *columns
    )
    sampled_words = (F.count("shard") * F.col("size")).alias("taken")
    return samples_by_doc.agg(
        sampled_words, F.sort_array(F.collect_list("shard")).alias("shards")
    ).drop("rank")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the unobfuscated ones."""
    unobfuscated = F.filter("personal_data", lambda span: ~span["disguised"])
    counts = [
        (
            F.size(unobfuscated) - F.size(F.array_remove(unobfuscated["kind"], kind))
        ).cast("bigint")
        for kind in KINDS
    ]
    return find_personal_data(read_corpus(spark, source)).select(
        "doc_id",
        *(count.alias(f"n_{kind}") for kind, count in zip(KINDS, counts)),
        F.sha2(_format_spans(unobfuscated), 256).alias("base_sha256"),
        _format_spans(F.col("personal_data")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return the near-duplicate cluster and link count for each document."""
    return jaccard_join(read_corpus(spark, source))
