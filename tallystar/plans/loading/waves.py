"""Append exports from new survey waves to an existing star schema, and refresh the cross-wave report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.quantiles import exact_quantiles, ratio_slices
from tallystar.plans.loading.exports import stage_exports, build_quarantine_tables
from tallystar.questionnaire import BRIDGES, DIMENSIONS, FACT_TABLE
from tallystar.runtime import materialize
from tallystar.sources.files import scratch_folder
from tallystar.sources.landing import LandedExports, restore_exports
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import ORDER_COLUMN, Warehouse
from tallystar.star.catalog import OPTION_KEY, open_catalog
from tallystar.star.cleaning import Rates, drop_blanked, build_fact_rows
from tallystar.star.storage import PARTITION_COLUMNS, dimension_rows
from tallystar.star.stored import StarSchema, get_paid_respondents
from tallystar.star.tallies import aggregate_by_bridge

WAVE_REPORT_TABLE = "OptionByWave"


def load_dated_exports(path: str, warehouse: Warehouse, rates: Rates) -> None:
    """Append exports to a star schema whose fact table has ``row_no``, taking the year from each key's first date.

    New rows are numbered after existing ones, by object key and line. Exports with no date are audited as ``undated``.
    """
    stored_tables = Tables(warehouse.spark, warehouse.root)
    year = F.regexp_extract("object_key", "([0-9]{4})-[0-9]{2}-[0-9]{2}", 1).try_cast(
        "int"
    )
    max_row_no = stored_tables.stored_respondents.selectExpr(
        "coalesce(max(row_no), 0)"
    ).first()[0]
    with stage_exports(
        LandedExports.read(warehouse.spark, path).refusing(year.isNull(), "undated"),
        rates,
    ) as exports:
        accepted = drop_blanked(exports.ordered_records())
        numbered = accepted.withColumns(
            {"survey_year": year, "row_no": F.col(ORDER_COLUMN) + max_row_no}
        )
        tables = {
            FACT_TABLE: build_fact_rows(numbered, "survey_year", "row_no"),
            BRIDGES: open_catalog(stored_tables.options).links(accepted),
        }
        with warehouse.load() as load:
            load.write_all(
                tables | build_quarantine_tables(exports),
                partition_by=PARTITION_COLUMNS,
            )


def compute_option_usage_by_wave(star: StarSchema) -> DataFrame:
    """Return the paid respondent count, share of those answering the question, and median pay per wave and option."""
    catalog = open_catalog(star.options)
    paid_respondents = star.with_choices(
        catalog, get_paid_respondents(star.fact, "survey_year")
    )
    # Bucket pay once per respondent instead of per choice. Sort for locality: adjacent rows update the same few counts.
    choice_sets = materialize(
        paid_respondents.withColumn("slice", ratio_slices("pay")).sortWithinPartitions(
            "survey_year", "slice"
        )
    )
    pay_stats = exact_quantiles(
        catalog.members(choice_sets),
        ["survey_year", "slot"],
        "pay",
        {"median_pay": 0.5},
        lambda _: F.col("slice"),
    )
    return (
        catalog.describe(
            pay_stats.toDF(
                "survey_year", "slot", "respondents", "mean_pay", "median_pay"
            )
        )
        .join(
            aggregate_by_bridge(catalog, choice_sets, ["survey_year"]),
            ["survey_year", "bridge"],
        )
        .withColumn("share", F.expr("respondents / bridge_respondents"))
        .select("survey_year", *OPTION_KEY, "respondents", "share", "median_pay")
    )


def new_wave_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived exports into a copy of the star schema, and report usage and pay per option for all waves."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    copies = {FACT_TABLE: tables.stored_respondents, BRIDGES: tables.stored_bridges}
    with warehouse.load() as load:
        load.write_all(
            {**copies, DIMENSIONS: dimension_rows(tables.options)},
            "ignore",
            PARTITION_COLUMNS,
        )
    with scratch_folder(spark, "landing") as landing_dir:
        restore_exports(tables.export_lines, landing_dir)
        load_dated_exports(landing_dir, warehouse, Rates(tables.rates))
    return warehouse.write(
        WAVE_REPORT_TABLE,
        compute_option_usage_by_wave(StarSchema.read(spark, warehouse.root)),
        "overwrite",
    )
