"""Audit and repair the stored star schema, whose tables do not enforce keys or constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.numbers import is_finite
from tallystar.operators.frames import literal_frame, union_all
from tallystar.operators.joins import broadcast_if_small
from tallystar.questionnaire import (
    BRIDGE_NAMES,
    BRIDGES,
    COUNT_COLUMNS,
    COUNTED_QUESTIONS,
    DIMENSION_NAMES,
    DIMENSIONS,
    FACT_TABLE,
    LINK_COLUMNS,
    MAX_PAY_USD,
)
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import OPTION_KEY, open_catalog, options_by_bridge
from tallystar.star.storage import PARTITION_COLUMNS, dimension_rows
from tallystar.star.stored import (
    StarSchema,
    get_current_respondents,
    current_rows,
    with_is_stored,
)

QUARANTINED_LINK_TABLE = "QuarantinedLink"

_CHECKS = (
    *((FACT_TABLE, check) for check in ("repeated_key", "bad_pay")),
    *(
        (bridge, check)
        for bridge in BRIDGE_NAMES
        for check in ("repeated_key", "orphan_response", "dangling_option")
    ),
    *((dimension, "repeated_name") for dimension in DIMENSION_NAMES),
)


def _count_links(links: DataFrame, bridges: Sequence[str], *keys: str) -> DataFrame:
    """Count rows (``rows_<n>``) and distinct options (``options_<n>``) of bridge n per ``response_id`` and ``keys``.

    Option ids are aggregated into 64-bit bitmasks. This reduces a respondent's links to about one row
    before the shuffle, whether or not the options exist in the dimension.
    """
    indices = range(len(bridges))
    bridge_lookup = literal_frame(
        links.sparkSession, enumerate(bridges), "n int, bridge string"
    )
    return (
        links.join(F.broadcast(bridge_lookup), "bridge")
        .selectExpr(
            "*",
            "shiftright(option_id, 6) AS word",
            "shiftleft(1L, int(option_id & 63)) AS bit",
        )
        .groupBy("response_id", *keys, "word")
        .agg(
            *(F.expr(f"count_if(n = {n}) AS rows_{n}") for n in indices),
            *(
                F.expr(f"bit_count(bit_or(if(n = {n}, bit, 0L))) AS options_{n}")
                for n in indices
            ),
        )
        .groupBy("response_id", *keys)
        .agg(
            *(
                F.expr(f"sum({metric}_{n}) AS {metric}_{n}")
                for metric in ("rows", "options")
                for n in indices
            )
        )
    )


def run_integrity_checks(star: StarSchema) -> DataFrame:
    """Return the number of rows checked and violations found for each table and check."""
    pay = F.col("comp_total_usd")
    is_valid_pay = is_finite(pay) & (pay <= MAX_PAY_USD)
    fact_results = (
        star.fact.groupBy("response_id")
        .agg(F.count("*").alias("n"), F.count_if(is_valid_pay).alias("sound"))
        .selectExpr(
            f"'{FACT_TABLE}'",
            "stack(2, 'repeated_key', n, n - 1, 'bad_pay', n, n - sound)",
        )
    )
    stack_args = ", ".join(
        f"'{bridge}', sum(rows_{n}), sum(options_{n})"
        for n, bridge in enumerate(BRIDGE_NAMES)
    )
    options = broadcast_if_small(
        options_by_bridge(star.options).selectExpr(*OPTION_KEY, "true AS known")
    )
    bridge_checks_expr = """stack(3, 'repeated_key', n, n - links, 'orphan_response', n, if(is_stored, 0L, n),
                           'dangling_option', n, if(known, 0L, n))"""
    bridge_results = (
        _count_links(
            star.links.join(options, OPTION_KEY, "left"), BRIDGE_NAMES, "known"
        )
        .transform(with_is_stored, star.fact)
        .groupBy("is_stored", "known")
        .agg(F.expr(f"stack({len(BRIDGE_NAMES)}, {stack_args}) AS (bridge, n, links)"))
        .selectExpr("bridge", bridge_checks_expr)
    )
    dimension_results = (
        star.options.filter(F.col("dimension").isin(*DIMENSION_NAMES))
        .groupBy("dimension", "option_name")
        .count()
        .selectExpr("dimension", "'repeated_name'", "count", "count - 1")
    )
    zero_counts = literal_frame(
        star.fact.sparkSession,
        ((*check, 0, 0) for check in _CHECKS),
        "table_name string, check_name string, checked_rows bigint, violations bigint",
    )
    return (
        union_all(
            df.toDF(*zero_counts.columns)
            for df in (zero_counts, fact_results, bridge_results, dimension_results)
        )
        .groupBy("table_name", "check_name")
        .agg(
            F.sum("checked_rows").alias("checked_rows"),
            F.sum("violations").alias("violations"),
        )
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, orphan links, dangling options and out-of-range pay across all 27 tables."""
    return run_integrity_checks(StarSchema.read(spark, data_dir))


def find_count_mismatches(fact: DataFrame, links: DataFrame) -> DataFrame:
    """Return respondent and bridge pairs whose link count conflicts with the fact table's item count.

    ``excess`` means more links than items, and ``absent`` means items but no links. Having fewer links than
    items is otherwise normal, since unmatched items are counted but not linked.
    """
    stack_args = ", ".join(
        f"'{question.bridge}', coalesce({question.count_column}, 0), coalesce(options_{n}, 0L)"
        for n, question in enumerate(COUNTED_QUESTIONS)
    )
    mismatch_expr = "CASE WHEN links > item_count THEN 'excess' WHEN item_count > 0 AND links = 0 THEN 'absent' END"
    return (
        get_current_respondents(fact, *COUNT_COLUMNS)
        .join(
            _count_links(links, [question.bridge for question in COUNTED_QUESTIONS]),
            "response_id",
            "left",
        )
        .selectExpr(
            "response_id",
            f"stack({len(COUNTED_QUESTIONS)}, {stack_args}) AS (bridge, item_count, links)",
        )
        .withColumn("finding", F.expr(mismatch_expr))
        .filter("finding IS NOT NULL")
    )


def incomplete_bridge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find respondents whose bridge rows are inconsistent with their fact row, for example after a partial load."""
    tables = Tables(spark, data_dir)
    return find_count_mismatches(tables.stored_respondents, tables.stored_bridges)


def repair_star(star: StarSchema, target: Warehouse) -> DataFrame:
    """Write the star schema to ``target``, dropping superseded rows and duplicate, orphan or dangling links.

    Orphan and dangling links are deduplicated and written to a quarantine table. Returns a summary of
    the retained and removed rows for each response.
    """
    catalog = open_catalog(star.options)
    fact_summary = star.fact.groupBy("response_id").agg(
        F.max("row_no").alias("kept_row_no"), F.count("*").alias("rows")
    )
    responses = materialize(
        star.links.groupBy("response_id")
        .agg(F.count("*").alias("links"))
        .join(catalog.pack(star.links), "response_id", "left")
        .join(fact_summary, "response_id", "full")
    )
    links = catalog.unpack(responses.filter("choices IS NOT NULL"))
    orphan_links = links.filter("kept_row_no IS NULL").selectExpr(
        *LINK_COLUMNS, "'orphan' AS reason"
    )
    dangling_links = (
        catalog.dangling(star.links)
        .selectExpr(*LINK_COLUMNS, "'dangling' AS reason")
        .distinct()
    )
    tables = {
        FACT_TABLE: current_rows(star.fact),
        BRIDGES: links.filter("kept_row_no IS NOT NULL").select(*LINK_COLUMNS),
        DIMENSIONS: dimension_rows(star.options),
        QUARANTINED_LINK_TABLE: orphan_links.unionByName(dangling_links),
    }
    with target.load() as load:
        load.write_all(tables, "overwrite", PARTITION_COLUMNS)

    valid_link_count = F.when(
        F.expr("kept_row_no IS NOT NULL AND choices IS NOT NULL"), catalog.count()
    ).otherwise(0)
    return responses.withColumn("links_kept", valid_link_count.cast("long")).selectExpr(
        "response_id",
        "kept_row_no",
        "coalesce(rows - 1, 0) AS fact_rows_removed",
        "links_kept",
        "coalesce(links, 0) - links_kept AS links_removed",
    )


def warehouse_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a repaired copy of the stored star schema and report the removed row counts per response."""
    return repair_star(StarSchema.read(spark, data_dir), Warehouse(spark, output))
