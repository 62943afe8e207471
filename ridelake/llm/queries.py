"""Queries that run each text operator, with production settings, on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import mark_contaminated
from ridelake.llm.exact_duplicates import mark_exact_duplicates
from ridelake.llm.language import fit_language_model, identify_languages
from ridelake.llm.mixing import assign_round_robin_weights, mix_sources
from ridelake.llm.near_duplicates import mark_near_duplicates
from ridelake.llm.pitman_yor import score_texts
from ridelake.llm.tables import read_table
from ridelake.llm.token_counts import PieceCounter, count_tokens, read_pieces
from ridelake.llm.toxicity import fit_toxicity_model, score_toxicity
from ridelake.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
)

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a corpus-sized mix with round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of three folds (``held_out``) from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


EXACT_DUPLICATES_SQL = """
WITH hashed AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of the retained copy, the duplicate group size and the text digest for each document."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    marked = mark_exact_duplicates(docs.select("doc_id", "text", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return mark_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, excluding one of five folds (``held_out``) from training."""
    return score_texts(
        read_table(spark, data_dir, "documents"), train=~_in_fold(1, of=5)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag toxic sentences, holding out the labels of one of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "sentences"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(
        pages, URL_RULES, fit_url_model(apply_rules(pages, URL_RULES))
    ).drop("url")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and subword tokens, greedily matched to a public multilingual vocabulary."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, PieceCounter(read_pieces(VOCABULARY))).drop("text")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching benchmark items."""
    return mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
