"""Queries that run each operator with its production parameters on a full Parquet table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.class_model import fit_class_model, score_documents
from tallystar.llm.curriculum import Curriculum, plan_mix
from tallystar.llm.language import fit_language_classifier, identify_languages
from tallystar.llm.near_duplicates import cluster_near_duplicates
from tallystar.llm.nearest import build_index, search_index
from tallystar.llm.pages.extraction import extract_main_text, fit_extractor
from tallystar.llm.segmentation import load_pieces, sample_segmentations
from tallystar.llm.sentence_spans import remove_repeated_spans
from tallystar.llm.urls import ALLOW, BLOCK, classify_urls
from tallystar.operators.frames import literal_frame

# Mean weights of 5, 2 and 1: high-weight sources dominate early, and low-weight sources ramp up toward the end.
CURRICULUM = Curriculum([(7, 5, 3), (2, 2, 2), (0.5, 0.75, 2)])

URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document hashes to the given holdout fold. False when ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    predictions = identify_languages(
        docs, fit_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document's text and report what was removed."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based trigram model, holding out a tenth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(10, 0)
    model = fit_class_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to path templates labelled from the rule verdicts."""
    rules = literal_frame(spark, URL_RULES, "host string, path string, verdict string")
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def sampled_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct segmentations of each document, with their log inclusion probabilities."""
    return sample_segmentations(read_table(spark, data_dir, "documents"), load_pieces())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how often and at which positions each document appears in the training run under the curriculum."""
    return plan_mix(read_table(spark, data_dir, "documents"), CURRICULUM)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
