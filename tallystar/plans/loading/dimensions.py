"""Seed, extend and derive the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import repartition_small_scan
from tallystar.operators.joins import lookup
from tallystar.questionnaire import BRIDGES, DIMENSIONS, LINK_COLUMNS
from tallystar.runtime import materialize
from tallystar.sources.seed_script import read_seed_script
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import OPTION_KEY, open_catalog, options_by_bridge
from tallystar.star.dimensions import (
    has_dimensions,
    options_from_lists,
    require_unique,
    unstored_dimension_rows,
    with_serial_ids,
)
from tallystar.star.items import explode_items, find_unmatched_items
from tallystar.star.storage import PARTITION_COLUMNS, dimension_rows


def seed_dimensions(warehouse: Warehouse, options: DataFrame) -> None:
    """Idempotently write each dimension's distinct names, with sequential ids assigned in option id order."""
    names = options.groupBy("dimension", F.col("option_name").alias("name")).agg(
        F.min("option_id").alias("listed_as")
    )
    seed_rows = with_serial_ids(names, "listed_as", "name").select(
        "dimension", "id", "name"
    )
    new_rows = unstored_dimension_rows(warehouse, materialize(seed_rows))
    if not has_dimensions(warehouse) or not new_rows.isEmpty():
        warehouse.write(DIMENSIONS, new_rows, partition_by="dimension")


def seed_dimensions_from_script(warehouse: Warehouse, path: str) -> None:
    """Seed the dimensions from an SQL script. An invalid script is rejected before anything is written."""
    seed_dimensions(
        warehouse,
        options_from_lists(warehouse.spark, read_seed_script(warehouse.spark, path)),
    )


def dimension_tables_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the 12 dimension tables twice to simulate a redeployment, and return their rows."""
    options = Tables(spark, data_dir).options
    warehouse = Warehouse(spark, output)
    seed_dimensions(warehouse, options)
    seed_dimensions(warehouse, options)
    return warehouse.read(DIMENSIONS)


def add_frequent_options(
    responses: DataFrame,
    options: DataFrame,
    min_responses: int = 2,
    support_divisor: int = 500,
) -> DataFrame:
    """Return the options plus frequent unmatched items, which get the next available ids and are flagged ``is_new``.

    An item must appear in at least ``min_responses`` responses and at least ``1 / support_divisor`` of all responses.
    """
    total_responses = responses.agg(F.count_distinct("response_id")).scalar()
    frequent_items = (
        find_unmatched_items(responses, options, "response_id")
        .groupBy("dimension", "item")
        .agg(F.count_distinct("response_id").alias("responses"))
        .filter(
            (F.col("responses") >= min_responses)
            & (F.col("responses") * support_divisor >= total_responses)
        )
    )
    max_ids = options.groupBy("dimension").agg(F.max("option_id").alias("last_id"))
    new_options = (
        with_serial_ids(materialize(frequent_items), "item")
        .join(max_ids, "dimension", "left")
        .selectExpr(
            "dimension",
            "coalesce(last_id, 0) + id AS option_id",
            "item AS option_name",
            "true AS is_new",
        )
    )
    return options.selectExpr(
        "dimension", "option_id", "option_name", "false AS is_new"
    ).unionByName(new_options)


def dimension_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add frequent new items to the dimensions, preserving existing ids."""
    tables = Tables(spark, data_dir)
    extended = materialize(
        add_frequent_options(repartition_small_scan(tables.responses), tables.options)
    )
    Warehouse(spark, output).write(
        DIMENSIONS, require_unique(dimension_rows(extended)), "overwrite", "dimension"
    )
    return extended


def derive_star_vocabulary(
    warehouse: Warehouse, responses: DataFrame, support_divisor: int = 2000
) -> None:
    """Write dimensions containing every distinct item in the responses, along with their bridge tables.

    The vocabulary may be far too large to broadcast, but at most ``support_divisor`` items can each account for
    ``1 / support_divisor`` of all mentions. These use the option catalog; only the long tail joins the full vocabulary.
    """
    item_counts = materialize(
        explode_items(responses).groupBy("dimension", "item").count()
    )
    vocabulary = materialize(
        with_serial_ids(item_counts, "item").withColumnRenamed("id", "option_id")
    )
    options = vocabulary.withColumnRenamed("item", "option_name")
    frequent_options = options.filter(
        F.col("count") * support_divisor >= item_counts.agg(F.sum("count")).first()[0]
    )
    rare_links = lookup(
        find_unmatched_items(responses, frequent_options, "response_id"),
        vocabulary,
        ["dimension", "item"],
        "response_id",
    )
    tables = {
        DIMENSIONS: dimension_rows(options),
        BRIDGES: open_catalog(frequent_options)
        .links(responses)
        .union(rare_links.select(*LINK_COLUMNS).distinct()),
    }
    with warehouse.load() as load:
        load.write_all(tables, "overwrite", PARTITION_COLUMNS)


def count_links_per_option(tables: Tables) -> DataFrame:
    """Return each linked ``item`` with its ``id`` and total link count across its dimension's bridges."""
    return (
        tables.stored_bridges.groupBy(*OPTION_KEY)
        .count()
        .join(options_by_bridge(tables.options, keep=["dimension"]), OPTION_KEY)
        .groupBy(
            "dimension",
            F.col("option_name").alias("item"),
            F.col("option_id").alias("id"),
        )
        .agg(F.sum("count").alias("links"))
    )


def derived_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build dimensions and bridges from the answers, including write-ins, without a predefined option list."""
    warehouse = Warehouse(spark, output)
    derive_star_vocabulary(
        warehouse, repartition_small_scan(Tables(spark, data_dir).responses)
    )
    return count_links_per_option(Tables(spark, warehouse.root))
