"""Pay statistics and pay premiums by technology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import is_answered
from tallystar.operators.quantiles import exact_quantiles
from tallystar.runtime import materialize
from tallystar.star.catalog import OPTION_KEY, open_catalog
from tallystar.star.stored import StarSchema, get_paid_respondents
from tallystar.star.tallies import aggregate_by_bridge, aggregate_by_option


def compute_option_pay(star: StarSchema) -> DataFrame:
    """Compute each option's user count, mean pay and exact median pay among paid respondents."""
    catalog = open_catalog(star.options)
    choices = catalog.members(
        materialize(star.with_choices(catalog, get_paid_respondents(star.fact)))
    )
    medians = exact_quantiles(
        choices, ["slot"], "pay", {"median_pay": 0.5}, few_groups=catalog.is_small
    )
    return catalog.describe(medians).selectExpr(
        *OPTION_KEY,
        "option_name",
        "group_size AS respondents",
        "mean AS mean_pay",
        "median_pay",
    )


def pay_by_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema's main report: respondent count and pay for each option."""
    return compute_option_pay(StarSchema.read(spark, data_dir))


def compute_pay_premiums(star: StarSchema) -> DataFrame:
    """Compute each option's pay ratio of users to non-users who answered the same question.

    Differences in mean log pay are stratified by country and wave, then averaged, weighted by user count.
    Non-user totals are the bridge totals minus the user totals, so non-users are never enumerated.
    """
    catalog = open_catalog(star.options)
    strata_cols = ["country", "survey_year"]
    paid = get_paid_respondents(star.fact, *strata_cols).filter(is_answered("country"))
    choice_sets = materialize(
        star.with_choices(catalog, paid.withColumn("log_pay", F.log("pay")))
    )
    gap_expr = "log_pay / respondents - (bridge_log_pay - log_pay) / (bridge_respondents - respondents)"
    return (
        aggregate_by_option(catalog, choice_sets, strata_cols, sums=["log_pay"])
        .join(
            aggregate_by_bridge(catalog, choice_sets, strata_cols, sums=["log_pay"]),
            [*strata_cols, "bridge"],
        )
        .filter("respondents < bridge_respondents")
        .groupBy(*OPTION_KEY)
        .agg(
            F.count("*").alias("strata"),
            F.sum("respondents").alias("users"),
            F.expr(
                f"exp(sum(respondents * ({gap_expr})) / sum(respondents)) AS pay_ratio"
            ),
        )
    )


def option_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pay premium of each option's users relative to comparable non-users."""
    return compute_pay_premiums(StarSchema.read(spark, data_dir))
