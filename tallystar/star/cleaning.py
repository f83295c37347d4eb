"""Clean raw responses into fact rows: eligibility filtering, pay conversion to USD and rejection reasons."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.cells import answer, item_count
from tallystar.functions.numbers import (
    extract_currency_code,
    convert_to_usd,
    parse_amount,
    parse_years,
)
from tallystar.operators.frames import require_columns
from tallystar.operators.joins import broadcast_if_small
from tallystar.operators.versions import get_latest_records
from tallystar.questionnaire import (
    COUNTED_QUESTIONS,
    FACT_COLUMNS,
    ELIGIBILITY_RULES,
    LATE_AFTER_HOURS,
    MAX_PAY_USD,
    MISSING,
    REQUIRED_ANSWERS,
    REQUIRED_HEADERS,
    ROW_KEY,
    UNUSED_ANSWERS,
    VERSION_ORDER,
)

YEAR_COLUMNS = ("years_code", "work_exp")
# The columns needed to identify and validate a row.
VALIDATION_COLUMNS = (*ROW_KEY, *ELIGIBILITY_RULES, "currency", "comp_total")


class Rates:
    """Exchange rates ``(code, rate)`` in units per USD. The broadcast size check runs once for all joins in a job."""

    def __init__(self, table: DataFrame):
        self._table = broadcast_if_small(table.select("code", "rate"))

    def convert(self, responses: DataFrame) -> DataFrame:
        """Add ``code``, ``amount`` and ``comp_total_usd``. Values that cannot be parsed or converted are null."""
        return (
            with_reported_pay(responses)
            .join(self._table, "code", "left")
            .withColumn(
                "comp_total_usd", convert_to_usd(F.col("amount"), F.col("rate"))
            )
            .drop("rate")
        )


def with_reported_pay(responses: DataFrame) -> DataFrame:
    """Add the currency ``code`` and ``amount`` parsed from the respondent's answers."""
    return responses.withColumns(
        {
            "code": extract_currency_code(answer("currency")),
            "amount": parse_amount("comp_total"),
        }
    )


def filter_qualified(responses: DataFrame) -> DataFrame:
    """Keep eligible rows that answer the pay question, and drop the columns not needed downstream."""
    return responses.filter(_is_qualified()).drop(
        "main_branch", "attention_check", *UNUSED_ANSWERS
    )


def filter_accepted(responses: DataFrame, rates: Rates) -> DataFrame:
    """Keep qualified rows whose pay converts to USD and does not exceed ``MAX_PAY_USD``."""
    return rates.convert(filter_qualified(responses)).filter(
        F.col("comp_total_usd") <= MAX_PAY_USD
    )


def blank_rejected(responses: DataFrame, rates: Rates) -> DataFrame:
    """Add ``comp_total_usd``, setting it and all answers to null in rows that :func:`filter_accepted` would drop.

    Rejected rows can still be counted but use almost no space in Parquet. :func:`drop_blanked` removes them.
    """
    pay = F.col("comp_total_usd")
    validated = rates.convert(responses).withColumn(
        "comp_total_usd", F.when(_is_qualified() & (pay <= MAX_PAY_USD), pay)
    )
    masked_answers = {
        name: F.when(pay.isNotNull(), F.col(name)) for name in REQUIRED_ANSWERS
    }
    return validated.withColumns(masked_answers).drop("code", "amount")


def drop_blanked(responses: DataFrame) -> DataFrame:
    """Keep only the accepted rows from the output of :func:`blank_rejected`."""
    return responses.filter(F.col("comp_total_usd").isNotNull())


def with_validation_result(responses: DataFrame, rates: Rates) -> DataFrame:
    """Add the pay columns, ``qualified``, ``accepted`` and ``reason`` (the first failed rule) to every row."""
    rules = {
        **_qualification_conditions(),
        "bad_amount": F.col("amount").isNotNull(),
        "no_rate": F.col("comp_total_usd").isNotNull(),
        "over_bound": F.col("comp_total_usd") <= MAX_PAY_USD,
    }
    reason = F.coalesce(
        *(F.when(condition, None).otherwise(name) for name, condition in rules.items())
    )
    qualified = _is_qualified().eqNullSafe(True)
    return rates.convert(responses).withColumns(
        {"qualified": qualified, "accepted": reason.isNull(), "reason": reason}
    )


def is_eligible() -> Column:
    """Return whether the respondent is an employed professional who passed the attention check, regardless of pay.

    The result can be null if an eligibility column is null.
    """
    return reduce(operator.and_, _eligibility_conditions().values())


def _eligibility_conditions() -> dict[str, Column]:
    return {
        column: F.col(column).isin(*allowed_values)
        for column, allowed_values in ELIGIBILITY_RULES.items()
    }


def _qualification_conditions() -> dict[str, Column]:
    """Return the rules that need no exchange rate, keyed by rejection reason. A null value fails its rule."""
    return {**_eligibility_conditions(), "no_pay": F.col("comp_total") != MISSING}


def _is_qualified() -> Column:
    return reduce(operator.and_, _qualification_conditions().values())


def with_integer_years(responses: DataFrame) -> DataFrame:
    """Parse the two years-of-experience columns as integers."""
    return responses.withColumns(
        {column: parse_years(column) for column in YEAR_COLUMNS}
    )


def with_item_counts(responses: DataFrame) -> DataFrame:
    """Add an item count column for each multi-select question in ``COUNTED_QUESTIONS``."""
    return responses.withColumns(
        {
            question.count_column: item_count(question.column)
            for question in COUNTED_QUESTIONS
        }
    )


def build_fact_rows(accepted_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Transform accepted responses into the fact table columns, followed by ``extra_cols``."""
    return with_item_counts(with_integer_years(accepted_df)).selectExpr(
        *FACT_COLUMNS, *extra_cols
    )


def require_answer_columns(responses: DataFrame) -> DataFrame:
    """Validate that the columns required for a load are present, raising an error that lists any missing ones."""
    return require_columns(responses, REQUIRED_HEADERS, "the responses")


def get_latest_responses(responses: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the latest record for each response, selecting only the row key and ``columns``."""
    return get_latest_records(
        responses.select(*ROW_KEY, *columns), "response_id", VERSION_ORDER
    )


def is_late() -> Column:
    """Return whether a row landed more than a week after it was submitted. Never null."""
    return F.expr(
        f"coalesce(landed_at > submitted_at + INTERVAL {LATE_AFTER_HOURS} HOURS, false)"
    )
