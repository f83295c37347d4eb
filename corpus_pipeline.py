"""Pipeline that converts raw documents to token ids in training order.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns. See each operator for how it handles nulls, ties, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.curriculum import build_training_order
from tallystar.llm.language import fit_language_classifier, filter_by_language_score
from tallystar.llm.near_duplicates import drop_near_duplicates
from tallystar.llm.queries import CURRICULUM, read_table
from tallystar.llm.segmentation import load_pieces, sample_segmentations
from tallystar.llm.sentence_spans import remove_repeated_spans
from tallystar.runtime import new_scratch_path


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill in null labels."""
    return filter_by_language_score(docs, fit_language_classifier(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans, recompute ``n_chars``, and drop documents that become empty."""
    deduplicated_df = remove_repeated_spans(docs, report=False)
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast("bigint")
    ).filter("n_chars > 0")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times according to the curriculum, in training order."""
    return build_training_order(docs, CURRICULUM)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into distinct sampled segmentations, each validated by a round-trip decode."""
    return sample_segmentations(docs, load_pieces())


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
