"""Detect pay that is within the fixed limit but implausible for the respondent's country."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import is_answered
from tallystar.operators.joins import lookup
from tallystar.operators.quantiles import even_slices, exact_quantiles
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.star.cleaning import Rates, with_reported_pay
from tallystar.star.stored import get_paid_respondents

# The median absolute deviation of a standard normal variable.
_MAD_SCALE_FACTOR = 0.6745


def _with_log_pay(fact: DataFrame, *columns: str) -> DataFrame:
    """Return paid respondents who reported a country, with log pay in column ``x``."""
    return (
        get_paid_respondents(fact, "country", *columns)
        .filter(is_answered("country"))
        .withColumn("x", F.log("pay"))
    )


def _with_country_median(
    df: DataFrame, value_column: str, output_column: str, min_respondents: int
) -> DataFrame:
    """Add the exact per-country median of ``value_column``, dropping countries below ``min_respondents``."""
    medians = exact_quantiles(
        df, ["country"], value_column, {output_column: 0.5}, even_slices
    )
    eligible_medians = medians.filter(F.col("group_size") >= min_respondents).select(
        "country", output_column
    )
    return lookup(df, materialize(eligible_medians), ["country"], salt_by="response_id")


def find_pay_outliers(
    fact: DataFrame, max_score: float = 3.5, min_respondents: int = 10
) -> DataFrame:
    """Return respondents whose log pay has an absolute modified z-score above ``max_score`` within their country.

    The score uses the exact median and median absolute deviation, which are robust to outliers.
    """
    paid_respondents = materialize(_with_log_pay(fact))
    deviations = _with_country_median(
        paid_respondents, "x", "centre", min_respondents
    ).withColumn("gap", F.expr("abs(x - centre)"))
    return (
        _with_country_median(deviations, "gap", "deviation", min_respondents)
        .withColumn(
            "score",
            F.expr(f"try_divide({_MAD_SCALE_FACTOR}D * (x - centre), deviation)"),
        )
        .filter(F.abs("score") > max_score)
        .selectExpr(
            "response_id", "country", "pay", "exp(centre) AS typical_pay", "score"
        )
    )


def pay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pay outliers within each country, such as monthly amounts or amounts in the wrong unit."""
    return find_pay_outliers(Tables(spark, data_dir).stored_respondents)


def find_currency_errors(
    fact: DataFrame, rates: Rates, max_factor: float = 3.0, min_respondents: int = 10
) -> DataFrame:
    """Return respondents whose pay is implausible as reported but plausible in their country's most common currency.

    Pay is plausible if it is within a factor of ``max_factor`` of the country median. ``likely_pay`` is the
    reported amount converted to USD from the most common currency (``usual_code``) at the given rates.
    """
    reported_pay = with_reported_pay(_with_log_pay(fact, "currency", "comp_total"))
    paid_respondents = materialize(
        reported_pay.selectExpr(
            "response_id", "country", "code AS named_code", "comp_total", "pay", "x"
        )
    )
    top_currencies = (
        paid_respondents.filter("named_code IS NOT NULL")
        .groupBy("country", "named_code")
        .count()
        .groupBy("country")
        .agg(F.expr("min_by(named_code, (-count, named_code)) AS currency"))
    )
    log_threshold = math.log(max_factor)
    outliers = _with_country_median(
        paid_respondents, "x", "centre", min_respondents
    ).filter(F.expr("abs(x - centre)") > log_threshold)
    return (
        rates.convert(
            lookup(
                outliers,
                materialize(top_currencies),
                ["country"],
                salt_by="response_id",
            )
        )
        .filter(
            F.expr("named_code <> code")
            & (F.expr("abs(ln(comp_total_usd) - centre)") <= log_threshold)
        )
        .selectExpr(
            "response_id",
            "country",
            "named_code",
            "code AS usual_code",
            "pay",
            "comp_total_usd AS likely_pay",
        )
    )


def currency_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pay that was probably reported in the wrong currency and suggest a corrected value."""
    tables = Tables(spark, data_dir)
    return find_currency_errors(tables.stored_respondents, Rates(tables.rates))
