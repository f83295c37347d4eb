"""Denormalize the star schema to one row per respondent, for tools that read CSV and cannot join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.planning import prevent_inlining, constant_array
from tallystar.questionnaire import ITEM_SEPARATOR, ListQuestion
from tallystar.runtime import new_scratch_path
from tallystar.sources.extracts import read_extract, write_extract
from tallystar.star.catalog import Catalog, BitSetCatalog, open_catalog
from tallystar.star.stored import StarSchema, get_current_respondents

MART_COLUMNS = ("survey_year", "country", "dev_type", "comp_total_usd")


def flatten(star: StarSchema) -> DataFrame:
    """Return one row per respondent, listing each multi-select question's selected option names in id order."""
    catalog = open_catalog(star.options)
    choice_sets = star.with_choices(
        catalog, get_current_respondents(star.fact, *MART_COLUMNS), keep_all=True
    )
    return (
        _resolve_names_inline(choice_sets, catalog)
        if catalog.is_small
        else _resolve_names_by_join(choice_sets, catalog)
    )


def _resolve_names_by_join(choice_sets: DataFrame, catalog: Catalog) -> DataFrame:
    listagg_expr = (
        f"listagg(option_name, '{ITEM_SEPARATOR}') WITHIN GROUP (ORDER BY option_id)"
    )
    agg_exprs = (
        f"{listagg_expr} FILTER (WHERE bridge = '{q.bridge}') AS {q.column}"
        for q in catalog.questions
    )
    option_names = (
        catalog.describe(catalog.members(choice_sets))
        .groupBy("response_id")
        .agg(*map(F.expr, agg_exprs))
    )
    return choice_sets.drop("choices").join(option_names, "response_id", "left")


def _resolve_names_inline(choice_sets: DataFrame, catalog: BitSetCatalog) -> DataFrame:
    """Decode bitsets to option names within each row, without exploding to one row per selection."""

    def build_answer_column(question: ListQuestion) -> Column:
        slot_names = (
            option.option_name if option.bridge == question.bridge else None
            for option in catalog.options
        )
        names = constant_array(slot_names, "string")
        joined = F.array_join(
            F.transform("slots", lambda slot: names[slot]), ITEM_SEPARATOR
        )
        return F.when(catalog.count(question.bridge) > 0, joined).alias(question.column)

    with_slots = choice_sets.withColumn("slots", prevent_inlining(catalog.slot_array()))
    return with_slots.select(
        "response_id", *MART_COLUMNS, *map(build_answer_column, catalog.questions)
    )


def respondent_wide_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the denormalized star schema as CSV, partitioned by survey year, and read it back."""
    mart = flatten(StarSchema.read(spark, data_dir))
    output_dir = output or new_scratch_path(spark, "mart")
    write_extract(mart, output_dir, partition_by="survey_year")
    return read_extract(spark, output_dir, mart.schema)
