"""Correct a loaded star schema by rolling back deliveries or merging options. Both operations are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import repartition_small_scan
from tallystar.operators.graphs import resolve_chains
from tallystar.operators.joins import broadcast_if_small, lookup
from tallystar.questionnaire import (
    BRIDGES,
    DIMENSIONS,
    FACT_TABLE,
    REQUIRED_ANSWERS,
    VERSION_ORDER,
)
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import (
    OPTION_KEY,
    Catalog,
    open_catalog,
    open_id_catalog,
    options_by_bridge,
)
from tallystar.star.cleaning import (
    Rates,
    filter_accepted,
    build_fact_rows,
    get_latest_responses,
)
from tallystar.star.storage import PARTITION_COLUMNS, dimension_rows

WITHDRAWN_TABLE = "WithdrawnDelivery"


def _build_current_star(
    responses: DataFrame, rates: Rates, catalog: Catalog
) -> dict[str, DataFrame]:
    """Build fact rows (with source lineage) and bridge links for responses whose latest row passes validation."""
    accepted = materialize(
        filter_accepted(get_latest_responses(responses, *REQUIRED_ANSWERS), rates)
    )
    return {
        FACT_TABLE: build_fact_rows(accepted, *VERSION_ORDER),
        BRIDGES: catalog.links(accepted),
    }


def find_broken_deliveries(responses: DataFrame, min_rows: int = 10) -> DataFrame:
    """Return deliveries that have at least ``min_rows`` distinct rows and an all-null required answer column."""
    has_null_column = F.least(*map(F.count, REQUIRED_ANSWERS)) == 0
    incomplete = (
        responses.groupBy("delivery_id")
        .agg(has_null_column.alias("lost_column"))
        .filter("lost_column")
    )
    row_counts = responses.groupBy("delivery_id").agg(
        F.count_distinct("line_no").alias("rows")
    )
    return incomplete.join(
        row_counts.filter(F.col("rows") >= min_rows), "delivery_id"
    ).select("delivery_id")


def roll_back_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    responses: DataFrame,
    rates: Rates,
    catalog: Catalog,
) -> None:
    """Atomically rewrite the star schema as if the given and previously withdrawn deliveries had never been loaded.

    Only the affected responses are reprocessed, using their remaining rows.
    """
    withdrawn = warehouse.read(WITHDRAWN_TABLE, "delivery_id bigint").union(
        deliveries.select("delivery_id")
    )
    withdrawn = broadcast_if_small(materialize(withdrawn.distinct()))
    affected_ids = (
        responses.join(withdrawn, "delivery_id").select("response_id").distinct()
    )
    affected_ids = broadcast_if_small(materialize(affected_ids))
    remaining = responses.join(withdrawn, "delivery_id", "anti").join(
        affected_ids, "response_id"
    )
    tables = {
        table: warehouse.read(table)
        .join(affected_ids, "response_id", "anti")
        .unionByName(df)
        .select(*df.columns)
        for table, df in _build_current_star(remaining, rates, catalog).items()
    }
    with warehouse.load() as load:
        load.write_all(
            {**tables, WITHDRAWN_TABLE: withdrawn}, "overwrite", PARTITION_COLUMNS
        )


def delivery_rollback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all deliveries, roll back those with an all-null required column, and report each respondent's outcome."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    responses = repartition_small_scan(tables.responses)
    rates = Rates(tables.rates)
    catalog = open_catalog(tables.options)
    with warehouse.load() as load:
        load.write_all(
            _build_current_star(responses, rates, catalog),
            "overwrite",
            PARTITION_COLUMNS,
        )
    lineage_before = warehouse.read(FACT_TABLE).selectExpr(
        "response_id", "struct(delivery_id, line_no) AS source"
    )
    roll_back_deliveries(
        warehouse, find_broken_deliveries(tables.responses), responses, rates, catalog
    )

    outcome_expr = """CASE WHEN delivery_id IS NULL THEN 'removed'
                      WHEN source = struct(delivery_id, line_no) THEN 'kept' ELSE 'restored' END AS outcome"""
    return (
        lineage_before.join(warehouse.read(FACT_TABLE), "response_id", "full")
        .join(
            warehouse.read(BRIDGES).groupBy("response_id").count(),
            "response_id",
            "left",
        )
        .selectExpr(
            "response_id",
            outcome_expr,
            *VERSION_ORDER,
            "comp_total_usd",
            "coalesce(count, 0) AS links",
        )
    )


def resolve_merge_targets(merges: DataFrame, options: DataFrame) -> DataFrame:
    """Return the options to merge, each with the final target of its merge chain as ``merged_into``.

    If an option has several targets, the lowest id is used. Options in or leading into a cycle are not merged.
    """
    edges = merges.selectExpr(
        "dimension", "old_option_id AS source", "new_option_id AS target"
    )
    for endpoint in ("source", "target"):
        edges = edges.join(
            options.selectExpr("dimension", f"option_id AS {endpoint}"),
            ["dimension", endpoint],
            "semi",
        )
    edges = (
        edges.filter("source <> target")
        .groupBy("dimension", "source")
        .agg(F.min("target").alias("target"))
    )
    non_terminal = edges.selectExpr("dimension", "source AS target", "false AS arrived")
    resolved = resolve_chains(
        edges.join(non_terminal, ["dimension", "target"], "left").fillna(True),
        ["dimension"],
    )
    resolved = resolved.selectExpr(
        "dimension", "source AS option_id", "target AS merged_into"
    )
    return materialize(options.join(resolved, ["dimension", "option_id"]))


def apply_option_merges(
    warehouse: Warehouse,
    links: DataFrame,
    options: DataFrame,
    resolved_merges: DataFrame,
) -> None:
    """Rewrite the dimensions without the merged options, and the bridges with links remapped and deduplicated."""
    mapping = options_by_bridge(resolved_merges, keep=["merged_into"])
    remapped = lookup(links, mapping, OPTION_KEY, salt_by="response_id", how="left")
    remapped = remapped.withColumn("option_id", F.coalesce("merged_into", "option_id"))
    tables = {
        DIMENSIONS: dimension_rows(
            options.join(resolved_merges, ["dimension", "option_id"], "anti")
        ),
        BRIDGES: open_id_catalog(options).distinct(remapped),
    }
    with warehouse.load() as load:
        load.write_all(tables, "overwrite", PARTITION_COLUMNS)


def option_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the listed option merges, and count each option's links before and after."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    resolved_merges = resolve_merge_targets(tables.option_merges, tables.options)
    apply_option_merges(
        warehouse, tables.stored_bridges, tables.options, resolved_merges
    )
    merged_tables = Tables(spark, warehouse.root)
    stored_links = open_id_catalog(tables.options).distinct(tables.stored_bridges)
    counts_before = stored_links.groupBy(*OPTION_KEY).agg(
        F.count("response_id").alias("links_before")
    )
    counts_after = merged_tables.stored_bridges.groupBy(*OPTION_KEY).agg(
        F.count("*").alias("links_after")
    )
    return (
        counts_before.join(counts_after, OPTION_KEY, "full")
        .join(
            options_by_bridge(resolved_merges, keep=["merged_into"]).drop(
                "option_name"
            ),
            OPTION_KEY,
            "left",
        )
        .join(options_by_bridge(merged_tables.options), OPTION_KEY, "left")
        .select(
            *OPTION_KEY, "merged_into", "option_name", "links_before", "links_after"
        )
        .fillna(0, ["links_before", "links_after"])
    )
