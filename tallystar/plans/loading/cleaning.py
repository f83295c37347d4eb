"""Run each cleaning step of the load separately to inspect its effect on a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.frames import repartition_small_scan
from tallystar.questionnaire import COUNT_COLUMNS, REQUIRED_ANSWERS, ROW_KEY
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.cleaning import (
    YEAR_COLUMNS,
    Rates,
    filter_qualified,
    require_answer_columns,
    with_item_counts,
    with_validation_result,
    with_integer_years,
)

REJECTED_TABLE = "RejectedResponse"


def qualify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to attentive, employed professionals who answered the pay question, and drop unused columns."""
    return filter_qualified(
        require_answer_columns(Tables(spark, data_dir).responses).selectExpr(
            *ROW_KEY, *REQUIRED_ANSWERS
        )
    )


def pay_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's currency code, amount and pay in USD at the current exchange rates."""
    tables = Tables(spark, data_dir)
    return (
        Rates(tables.rates)
        .convert(tables.responses)
        .select(*ROW_KEY, "code", "amount", "comp_total_usd")
    )


def experience_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's years of coding and work experience as integers."""
    return with_integer_years(
        Tables(spark, data_dir).responses.select(*ROW_KEY, *YEAR_COLUMNS)
    )


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's item counts for the ten counted multi-select answers."""
    return with_item_counts(
        repartition_small_scan(Tables(spark, data_dir).responses)
    ).selectExpr(*ROW_KEY, *COUNT_COLUMNS)


def get_rejected_rows(responses: DataFrame, rates: Rates) -> DataFrame:
    """Return the rows that fail validation, with all input columns and the first failed rule as ``reason``."""
    return (
        with_validation_result(responses, rates)
        .filter("NOT accepted")
        .select(*responses.columns, "reason")
    )


def rejected_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows that fail validation, and return their keys, rejection reasons and reported pay."""
    tables = Tables(spark, data_dir)
    rejected = get_rejected_rows(tables.responses, Rates(tables.rates))
    stored = Warehouse(spark, output).write(REJECTED_TABLE, rejected, "overwrite")
    return stored.select(*ROW_KEY, "reason", "currency", "comp_total")
