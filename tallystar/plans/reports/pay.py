"""Pay by country, wave, role and experience. All medians, percentiles and ranks are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.cells import label
from tallystar.operators.joins import lookup
from tallystar.operators.quantiles import exact_quantiles, rank_distinct_values
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.stored import get_paid_respondents

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
CUBE_TABLE = "PayCube"
CUBE_DIMENSIONS = ("country", "dev_type", "remote_work")

# Sentinel country for the global ranking. Labels are never empty, so it cannot collide with a real country.
_GLOBAL_SCOPE = ""


def compute_country_pay_percentiles(fact: DataFrame) -> DataFrame:
    """Compute five pay percentiles and the year-over-year median ratio for each wave and country."""
    paid = get_paid_respondents(fact, "survey_year", label("country"))
    prev_year_window = (
        Window.partitionBy("country")
        .orderBy(F.col("survey_year").cast("long"))
        .rangeBetween(-1, -1)
    )
    return exact_quantiles(paid, ["survey_year", "country"], "pay", PERCENTILES).select(
        "survey_year",
        "country",
        F.col("group_size").alias("respondents"),
        *PERCENTILES,
        (F.col("p50") / F.max("p50").over(prev_year_window)).alias("median_ratio"),
    )


def pay_percentiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pay percentiles and growth in median pay by country and wave."""
    return compute_country_pay_percentiles(Tables(spark, data_dir).stored_respondents)


def build_pay_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of respondent counts and pay by wave, country, role and remote work status; null means "all".

    Respondents are pre-aggregated at the finest grain, so only those rows are expanded into the 16 grouping sets.
    """
    dimensions = ("survey_year", *CUBE_DIMENSIONS)
    return (
        get_paid_respondents(fact, "survey_year", *map(label, CUBE_DIMENSIONS))
        .groupBy(*dimensions)
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n",
                    "sum(pay) AS total",
                    "min(pay) AS least",
                    "max(pay) AS most",
                ),
            )
        )
        .cube(*dimensions)
        .agg(
            F.expr("sum(n) AS respondents"),
            F.expr("sum(total) / sum(n) AS mean_pay"),
            F.expr("min(least) AS min_pay"),
            F.expr("max(most) AS max_pay"),
        )
        .filter("respondents > 0")
    )


def pay_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dashboard extract of respondent counts and pay with all subtotals."""
    cube = build_pay_cube(Tables(spark, data_dir).stored_respondents)
    return Warehouse(spark, output).write(CUBE_TABLE, cube, "overwrite")


def compute_pay_ranks(fact: DataFrame) -> DataFrame:
    """Compute each respondent's country rank, global rank and country percentile by pay.

    Distinct pay values are ranked in range buckets, and the ranks are joined back to the respondents.
    """
    paid = materialize(get_paid_respondents(fact, label("country")))
    scoped_pay = paid.select(
        F.explode(F.array("country", F.lit(_GLOBAL_SCOPE))).alias("country"), "pay"
    )
    ranks = materialize(
        rank_distinct_values(scoped_pay, ["country"], "pay").selectExpr(
            "country",
            "pay",
            "group_size - below - copies + 1 AS rank",
            "(below + copies) / group_size AS percentile",
        )
    )
    is_global = F.col("country") == _GLOBAL_SCOPE
    combined_ranks = ranks.filter(~is_global).join(
        ranks.filter(is_global).selectExpr("pay", "rank AS world_rank"), "pay"
    )
    return lookup(
        paid, materialize(combined_ranks), ["country", "pay"], salt_by="response_id"
    ).selectExpr(
        "response_id",
        "country",
        "pay",
        "rank AS country_rank",
        "world_rank",
        "percentile AS country_percentile",
    )


def pay_rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each respondent by pay within their country and globally."""
    return compute_pay_ranks(Tables(spark, data_dir).stored_respondents)


def compute_experience_curves(
    fact: DataFrame, band_years: int = 5, max_band_start: int = 30
) -> DataFrame:
    """Compute median pay by role and coding experience band, and its ratio to that of the role's lowest band."""
    banded = (
        get_paid_respondents(fact, label("dev_type"), "years_code")
        .filter("years_code >= 0")
        .withColumn(
            "band_start",
            F.expr(f"least(years_code - years_code % {band_years}, {max_band_start})"),
        )
    )
    role_window = Window.partitionBy("dev_type")
    cumulative_window = role_window.orderBy("band_start")
    return exact_quantiles(
        banded, ["dev_type", "band_start"], "pay", {"median_pay": 0.5}
    ).select(
        "dev_type",
        "band_start",
        F.col("group_size").alias("respondents"),
        "median_pay",
        (F.col("median_pay") / F.first("median_pay").over(cumulative_window)).alias(
            "pay_index"
        ),
        (
            F.sum("group_size").over(cumulative_window)
            / F.sum("group_size").over(role_window)
        ).alias("cumulative_share"),
    )


def pay_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how pay grows with experience in each role."""
    return compute_experience_curves(Tables(spark, data_dir).stored_respondents)
