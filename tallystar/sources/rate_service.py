"""Parse stored exchange rate API responses, such as ``{"base": "USD", "rates": {"EUR": 0.92}}``.

Jobs never call the API directly, so every run is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.numbers import is_valid_rate
from tallystar.functions.planning import prevent_inlining
from tallystar.functions.text_formats import parse_json_document, extract_json_number


def _with_rates(snapshots_df: DataFrame) -> DataFrame:
    """Add a ``rates`` map parsed from the payload, or null unless the payload is a complete USD-based response."""
    rates = F.expr(
        "if(try_variant_get(reply, '$.base', 'string') = 'USD',"
        " try_variant_get(reply, '$.rates', 'map<string, variant>'), NULL)"
    )
    return snapshots_df.withColumn(
        "reply", prevent_inlining(parse_json_document(F.col("payload")))
    ).withColumn("rates", rates)


def parse_quotes(snapshots_df: DataFrame) -> DataFrame:
    """Explode valid payloads into ``(code, fetched_at, rate)`` rows, keeping only positive, finite rates."""
    return (
        _with_rates(snapshots_df.select("fetched_at", "payload").distinct())
        .selectExpr("fetched_at", "explode_outer(rates) AS (code, value)")
        .select(
            "code",
            "fetched_at",
            prevent_inlining(extract_json_number(F.col("value"))).alias("rate"),
        )
        .filter(is_valid_rate(F.col("rate")))
    )


def find_invalid_payloads(snapshots_df: DataFrame) -> DataFrame:
    """Return snapshots whose payload is truncated, is not a JSON object, reports an error or has a non-USD base."""
    return (
        _with_rates(snapshots_df)
        .filter("rates IS NULL")
        .select("fetched_at", "payload")
        .distinct()
    )


def get_latest_quotes(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest quote for each currency code."""
    aggregates = (
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("rate", "fetched_at").alias("rate"),
    )
    return parse_quotes(snapshots_df).groupBy("code").agg(*aggregates)


def read_rate_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read one snapshot per file, using the file's modification time as ``fetched_at``."""
    payloads_df = spark.read.text(path, wholetext=True)
    return payloads_df.selectExpr(
        "_metadata.file_modification_time AS fetched_at", "value AS payload"
    )
