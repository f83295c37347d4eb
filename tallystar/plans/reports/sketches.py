"""Approximate aggregations using bounded-size sketches that can be merged without rescanning the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import is_answered, items
from tallystar.functions.planning import prevent_inlining
from tallystar.operators.frames import repartition_small_scan, stack_columns
from tallystar.questionnaire import ITEM_SEPARATOR, LIST_COLUMNS
from tallystar.runtime import materialize, tuned
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import OPTION_KEY, Catalog, open_catalog
from tallystar.star.cleaning import get_latest_responses
from tallystar.star.stored import StarSchema, get_paid_respondents

REACH_TABLE = "MonthlyReach"

# A KLL sketch of this size has a rank error below 0.3% with 99% confidence.
_KLL_SIZE = 1000
# 2**14 registers give distinct counts a standard error of 0.8%.
_LOG2_REGISTERS = 14
# A task holds this many KLL or HLL sketches (about 100 MB at most) before falling back to sort-based aggregation.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}
# With this many counters, a frequent-items sketch has an error below 0.05% of its input row count.
_MAX_COUNTERS = 6000
_TASKS_PER_MERGE = 256


def estimate_pay_percentiles(star: StarSchema) -> DataFrame:
    """Estimate the 10th, 50th and 90th pay percentiles per option and wave in one pass, using KLL sketches."""
    catalog = open_catalog(star.options)
    quantiles_expr = f"kll_sketch_get_quantile_double(kll_sketch_agg_double(pay, {_KLL_SIZE}), array(0.1D, 0.5D, 0.9D))"
    percentiles = (
        catalog.members(
            star.with_choices(catalog, get_paid_respondents(star.fact, "survey_year"))
        )
        .groupBy("slot", "survey_year")
        .agg(F.count("*").alias("respondents"), F.expr(quantiles_expr).alias("bands"))
        .transform(catalog.describe)
        .selectExpr(
            *OPTION_KEY,
            "survey_year",
            "respondents",
            "bands[0] AS p10",
            "bands[1] AS p50",
            "bands[2] AS p90",
        )
    )
    with tuned(percentiles.sparkSession, _SKETCH_AGG_SETTINGS):
        return materialize(percentiles)


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate pay percentiles for each option and wave."""
    return estimate_pay_percentiles(StarSchema.read(spark, data_dir))


def build_monthly_sketches(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of response ids for each option and ingestion month."""
    with_month = responses.withColumn(
        "month", F.expr("left(string(date(landed_at)), 7)")
    )
    return (
        catalog.matched_items(with_month, "response_id", "month")
        .groupBy("slot", "month")
        .agg(F.hll_sketch_agg("response_id", _LOG2_REGISTERS).alias("sketch"))
        .transform(catalog.describe)
        .select(*OPTION_KEY, "month", "sketch")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct responses per option, by month and across ``all`` months, using only the sketches."""
    overall = sketches.groupBy(*OPTION_KEY, F.lit("all").alias("month")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(overall).selectExpr(
        *OPTION_KEY, "month AS period_name", "hll_sketch_estimate(sketch) AS responses"
    )


def approx_option_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches of each option's response ids, and estimate its reach from them."""
    tables = Tables(spark, data_dir)
    sketches = build_monthly_sketches(
        repartition_small_scan(tables.responses), open_catalog(tables.options)
    )
    with tuned(spark, _SKETCH_AGG_SETTINGS):
        return estimate_reach(
            Warehouse(spark, output).write(REACH_TABLE, sketches, "overwrite")
        )


def find_frequent_combinations(
    responses: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find the option combinations selected by at least ``min_share`` of each multi-select question's respondents.

    Tasks build frequent-items sketches that are merged in two stages, so the long tail of rare combinations is
    never shuffled. The threshold is 10% below ``min_share``, so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    combination = F.array_join(
        F.sort_array(F.array_distinct(items("cell"))), ITEM_SEPARATOR
    )
    return (
        stack_columns(
            get_latest_responses(responses, *LIST_COLUMNS),
            [],
            LIST_COLUMNS,
            "column_name",
            "cell",
        )
        .filter(is_answered("cell"))
        .select("column_name", prevent_inlining(combination).alias("combination"))
        .filter("combination <> ''")
        .withColumn(
            "merge_group", F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
        )
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(combination, {_MAX_COUNTERS}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("answered"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_COUNTERS}) AS sketch"),
        )
        .selectExpr(
            "column_name",
            "answered",
            f"inline(approx_top_k_estimate(sketch, {_MAX_COUNTERS}))",
        )
        .filter(F.col("count") >= threshold * F.col("answered"))
        .selectExpr(
            "column_name", "item AS combination", "answered", "count AS responses"
        )
    )


def approx_common_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent option combinations for each multi-select question."""
    return find_frequent_combinations(Tables(spark, data_dir).responses)
