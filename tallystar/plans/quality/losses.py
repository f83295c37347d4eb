"""Report on responses excluded from the star schema because of missing or invalid pay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import label
from tallystar.operators.frames import stack_columns
from tallystar.sources.rate_service import get_latest_quotes
from tallystar.sources.tables import Tables
from tallystar.star.cleaning import (
    Rates,
    get_latest_responses,
    is_eligible,
    filter_qualified,
    with_validation_result,
)

COVERAGE_QUESTIONS = (
    "age",
    "country",
    "dev_type",
    "ed_level",
    "employment",
    "org_size",
    "remote_work",
)


def compute_coverage(
    responses: DataFrame, rates: Rates, questions: Sequence[str] = COVERAGE_QUESTIONS
) -> DataFrame:
    """Count eligible responses, and those that also have valid pay, per survey year, question and answer.

    ``representation`` is the group's acceptance rate divided by the overall rate for that survey year. A value
    below 1 means the group is under-represented in the star schema. Only the latest version of each response
    is counted.
    """
    validated = with_validation_result(responses, rates).withColumn(
        "eligible", is_eligible()
    )
    eligible = get_latest_responses(
        validated, "survey_year", "eligible", "accepted", *map(label, questions)
    ).filter("eligible")
    group_keys = ["survey_year", "question"]
    answer_counts = (
        stack_columns(
            eligible, ["survey_year", "accepted"], questions, "question", "answer"
        )
        .groupBy(*group_keys, "answer")
        .agg(F.count("*").alias("eligible"), F.count_if("accepted").alias("accepted"))
    )
    yearly_acceptance = answer_counts.groupBy(*group_keys).agg(
        F.expr("sum(accepted) / sum(eligible) AS wave_rate")
    )
    return answer_counts.join(yearly_acceptance, group_keys).selectExpr(
        *answer_counts.columns,
        "accepted / eligible AS acceptance_rate",
        "try_divide(accepted / eligible, wave_rate) AS representation",
    )


def pay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which groups of professionals are under-represented because of missing or invalid pay."""
    tables = Tables(spark, data_dir)
    return compute_coverage(tables.responses, Rates(tables.rates))


def find_unconverted_currencies(
    responses: DataFrame, rates: Rates, snapshots: DataFrame
) -> DataFrame:
    """Count qualified responses whose amount could not be converted to USD, per currency code.

    ``last_rate`` and ``last_fetched_at`` come from the rate service's latest quote for the currency, and are
    null if it was never quoted.
    """
    latest_quotes = get_latest_quotes(snapshots).selectExpr(
        "code", "rate AS last_rate", "fetched_at AS last_fetched_at"
    )
    return (
        rates.convert(filter_qualified(responses))
        .filter("code IS NOT NULL AND amount IS NOT NULL AND comp_total_usd IS NULL")
        .groupBy("code")
        .agg(
            F.count_distinct("response_id").alias("responses"),
            F.min("delivery_id").alias("first_delivery_id"),
        )
        .join(latest_quotes, "code", "left")
    )


def unquoted_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report currencies whose missing rate excludes respondents, with the last known rate as a possible fallback."""
    tables = Tables(spark, data_dir)
    return find_unconverted_currencies(
        tables.responses, Rates(tables.rates), tables.rate_snapshots
    )
