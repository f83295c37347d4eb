"""Validate, read and load CSV exports."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import literal_frame, repartition_small_scan, union_all
from tallystar.operators.joins import broadcast_if_small
from tallystar.questionnaire import (
    BRIDGE_NAMES,
    BRIDGES,
    DIMENSION_NAMES,
    DIMENSIONS,
    FACT_TABLE,
)
from tallystar.runtime import materialize, new_scratch_path
from tallystar.sources.exports import (
    AUDIT_COLUMNS,
    EXPORT_PREFIX,
    audit_headers,
    parse_lines,
)
from tallystar.sources.files import scratch_folder
from tallystar.sources.landing import (
    LandedExports,
    extract_archived_headers,
    restore_exports,
)
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import open_catalog
from tallystar.star.cleaning import Rates, blank_rejected, drop_blanked
from tallystar.star.dimensions import unstored_dimension_rows
from tallystar.star.storage import PARTITION_COLUMNS, dimension_rows, fact_and_bridges

AUDIT_TABLE = "ExportAudit"
QUARANTINED_LINE_TABLE = "QuarantinedLine"


def load_exports(
    path: str,
    warehouse: Warehouse,
    rates: Rates,
    options: DataFrame,
    prefix: str = EXPORT_PREFIX,
    survey_year: int | None = None,
) -> None:
    """Run the end-to-end load: append the exports at ``path`` to the star schema and commit all tables atomically.

    Missing options are added to the dimensions. Invalid files go to the audit table and invalid lines to quarantine.
    Exports do not identify their survey wave, so ``survey_year``, if given, is stored on the fact rows. If a
    response has several rows, reports use the latest by load, object key and line number.
    """
    with stage_exports(
        LandedExports.read(warehouse.spark, path, prefix), rates
    ) as exports:
        tables = build_star_tables(exports, warehouse, options, survey_year)
        with warehouse.load() as load:
            load.write_all(tables, partition_by=PARTITION_COLUMNS)


def stage_exports(
    exports: LandedExports, rates: Rates
) -> AbstractContextManager[LandedExports]:
    """Parse, validate and convert the exports once. Content is staged only for accepted records and malformed lines."""
    return exports.staged(partial(blank_rejected, rates=rates))


def build_star_tables(
    exports: LandedExports,
    warehouse: Warehouse,
    options: DataFrame,
    survey_year: int | None,
    *extra_columns: str,
) -> dict[str, DataFrame]:
    """Build each table's new rows from :func:`stage_exports` output. Fact rows and links include ``extra_columns``."""
    tables = fact_and_bridges(
        drop_blanked(exports.ordered_records()), open_catalog(options), *extra_columns
    )
    if survey_year is not None:
        tables[FACT_TABLE] = tables[FACT_TABLE].withColumn(
            "survey_year", F.lit(survey_year)
        )
    return {
        **tables,
        DIMENSIONS: unstored_dimension_rows(warehouse, dimension_rows(options)),
        **build_quarantine_tables(exports),
    }


def build_quarantine_tables(exports: LandedExports) -> dict[str, DataFrame]:
    """Build the audit and quarantine tables that record files and lines that could not be loaded."""
    return {AUDIT_TABLE: exports.audit(), QUARANTINED_LINE_TABLE: exports.bad_lines()}


def compute_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return row counts, distinct id counts and total pay for all 27 star schema tables, including empty ones."""

    def aggregate_table(table: str, name_expr: str, *agg_exprs: str) -> DataFrame:
        return (
            warehouse.read(table)
            .groupBy(F.expr(name_expr).alias("table_name"))
            .agg(*map(F.expr, agg_exprs))
        )

    row_count = "count(*) AS row_count"
    response_count = "count(DISTINCT response_id) AS responses"
    partial_stats = (
        _empty_table_stats(warehouse.spark),
        aggregate_table(
            FACT_TABLE,
            f"'{FACT_TABLE}'",
            row_count,
            response_count,
            "sum(comp_total_usd) AS usd_sum",
        ),
        # Two distinct counts in one aggregation would duplicate every link before the shuffle.
        aggregate_table(BRIDGES, "bridge", response_count),
        aggregate_table(
            BRIDGES, "bridge", row_count, "count(DISTINCT option_id) AS option_ids"
        ),
        aggregate_table(
            DIMENSIONS, "dimension", row_count, "count(DISTINCT id) AS option_ids"
        ),
    )
    stats = union_all(partial_stats, fill_missing=True)
    return stats.groupBy("table_name").agg(
        *(F.sum(column).alias(column) for column in stats.columns[1:])
    )


def _empty_table_stats(spark: SparkSession) -> DataFrame:
    rows = [
        (FACT_TABLE, 0, 0, None, 0.0),
        *((bridge, 0, 0, 0, None) for bridge in BRIDGE_NAMES),
        *((dimension, 0, None, 0, None) for dimension in DIMENSION_NAMES),
    ]
    schema = "table_name string, row_count bigint, responses bigint, option_ids bigint, usd_sum double"
    return literal_frame(spark, rows, schema)


def csv_star_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived exports as files, load them into the star schema and return per-table statistics."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    with scratch_folder(spark, "landing") as landing_dir:
        restore_exports(tables.export_lines, landing_dir)
        load_exports(landing_dir, warehouse, Rates(tables.rates), tables.options)
    return compute_table_stats(warehouse)


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived exports as files and read them into a common schema, regardless of column layout."""
    landing_dir = new_scratch_path(spark, "landing")
    restore_exports(Tables(spark, data_dir).export_lines, landing_dir)
    return LandedExports.read(spark, landing_dir).records()


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived export would be loaded, ignored or rejected, and which columns are missing."""
    return audit_headers(
        extract_archived_headers(Tables(spark, data_dir).export_lines)
    ).select(*AUDIT_COLUMNS, "data_lines")


def find_archived_bad_lines(archive: DataFrame) -> DataFrame:
    """Return malformed lines, with their location and ``reason``, from archived exports that pass the header audit."""
    valid_exports = audit_headers(extract_archived_headers(archive)).filter(
        "status = 'ok'"
    )
    layouts = broadcast_if_small(
        materialize(
            valid_exports.select("object_key", "header_line_no", "width", "positions")
        )
    )
    lines = (
        repartition_small_scan(archive)
        .join(layouts, "object_key")
        .filter("line_no > header_line_no")
    )
    parsed = parse_lines(lines, "object_key", "line_no")
    return parsed.filter("reason IS NOT NULL").select(
        "object_key", "line_no", "reason", "line_text"
    )


def csv_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed archived lines so that none are silently dropped."""
    bad_lines = find_archived_bad_lines(Tables(spark, data_dir).export_lines)
    return Warehouse(spark, output).write(
        QUARANTINED_LINE_TABLE, bad_lines, "overwrite"
    )
