"""Apply respondents' erasure requests to every table that contains their answers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import literal_frame, union_all
from tallystar.operators.joins import broadcast_if_small
from tallystar.plans.loading.cleaning import REJECTED_TABLE, get_rejected_rows
from tallystar.plans.loading.exports import (
    QUARANTINED_LINE_TABLE,
    find_archived_bad_lines,
)
from tallystar.plans.loading.merges import HISTORY_TABLE, build_answer_history
from tallystar.questionnaire import BRIDGES, FACT_TABLE
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import LoadTransaction, Warehouse
from tallystar.star.cleaning import Rates
from tallystar.star.storage import PARTITION_COLUMNS

ERASURE_AUDIT_TABLE = "ErasureAccount"
# Maps each table that contains answers to the audit column that counts its deleted rows.
COUNT_COLUMN_BY_TABLE = {
    FACT_TABLE: "fact_rows",
    BRIDGES: "link_rows",
    HISTORY_TABLE: "history_rows",
    REJECTED_TABLE: "rejected_rows",
    QUARANTINED_LINE_TABLE: "quarantined_lines",
}

_log = logging.getLogger(__name__)


def _with_erased_id(df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Add ``erased_id``: the id of the erasure request that matches the row, or null.

    Malformed lines have no id column, so they match if any comma-separated token equals a requested id.
    """
    if "response_id" in df.columns:
        return df.join(erased_ids, F.expr("response_id = erased_id"), "left")
    tokens = df.selectExpr(
        "sha2(line_text, 256) AS digest",
        "explode(split(replace(line_text, '\"'), ',')) AS piece",
    )
    matches = tokens.join(erased_ids, F.expr("piece = string(erased_id)"))
    min_ids = matches.groupBy("digest").agg(F.min("erased_id").alias("erased_id"))
    return df.join(min_ids, F.expr("sha2(line_text, 256) = digest"), "left").drop(
        "digest"
    )


def _move_erased_links(links: DataFrame, partition: str) -> DataFrame:
    """Route links that have an ``erased_id`` to ``partition``, nulling all other columns except ``response_id``."""
    is_retained = F.col("erased_id").isNull()
    masked_columns = {
        name: F.when(is_retained, F.col(f"`{name}`"))
        for name in links.columns
        if name != "response_id"
    }
    return links.withColumns(
        masked_columns | {"bridge": masked_columns["bridge"].otherwise(partition)}
    ).drop("erased_id")


def _rewrite_without_erased(
    load: LoadTransaction, marked_tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Rewrite each table without the rows that have an ``erased_id``, and return those rows' ids by table.

    Bridges have the most rows, so one pass yields both retained and erased links. Wide tables are rescanned for ids.
    """
    retained = {
        table: df.filter("erased_id IS NULL").drop("erased_id")
        for table, df in marked_tables.items()
    }
    erased = {
        table: df.select("erased_id").dropna() for table, df in marked_tables.items()
    }
    if BRIDGES in marked_tables:
        retained[BRIDGES] = _move_erased_links(
            marked_tables[BRIDGES], load.spare_partition(BRIDGES)
        )
    load.write_all(retained, "overwrite", PARTITION_COLUMNS)
    if BRIDGES in marked_tables:
        erased[BRIDGES] = load.spare_rows(BRIDGES).selectExpr(
            "response_id AS erased_id"
        )
    return erased


def _count_erased_rows(erased_by_table: dict[str, DataFrame], *keys: str) -> DataFrame:
    combined = union_all(
        df.select(*keys, F.lit(table).alias("table"))
        for table, df in erased_by_table.items()
    )
    counts = (
        F.count_if(F.col("table") == table).alias(name)
        for table, name in COUNT_COLUMN_BY_TABLE.items()
    )
    return combined.groupBy(*keys).agg(*counts)


def erase_respondents(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Atomically rewrite the tables without the requested responses, and append deleted row counts to the audit table.

    Superseded files are deleted only if this run wrote them. Files from earlier runs are never modified: their
    folders are logged and returned, and the erasure is complete only once their owner has deleted them too.
    """
    unique_requests = materialize(
        requests.groupBy("response_id").agg(F.min("requested_at").alias("requested_at"))
    )
    erased_ids = broadcast_if_small(
        unique_requests.selectExpr("response_id AS erased_id")
    )
    stored_tables = {
        table: warehouse.read(table)
        for table in COUNT_COLUMN_BY_TABLE
        if table in warehouse.tables()
    }
    # Rewriting the fact table would lose its load order, so preserve that order as a column.
    stored_tables[FACT_TABLE] = Tables(
        warehouse.spark, warehouse.root
    ).stored_respondents
    marked_tables = {
        table: _with_erased_id(df, erased_ids) for table, df in stored_tables.items()
    }
    with warehouse.load() as load:
        erased_counts = _count_erased_rows(
            _rewrite_without_erased(load, marked_tables), "erased_id"
        ).withColumnRenamed("erased_id", "response_id")
        load.write(
            ERASURE_AUDIT_TABLE,
            unique_requests.join(erased_counts, "response_id", "left").fillna(0),
        )
    stale_folders = warehouse.remove_own_superseded(stored_tables)
    for folder in stale_folders:
        _log.warning(
            "%s may still hold erased rows; remove it to complete the erasure", folder
        )
    return stale_folders


def respondent_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply erasure requests to a copy of the five answer tables, and report deleted and remaining row counts."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    copies = {
        FACT_TABLE: tables.stored_respondents,
        BRIDGES: tables.stored_bridges,
        HISTORY_TABLE: build_answer_history(tables.responses),
        REJECTED_TABLE: get_rejected_rows(tables.responses, Rates(tables.rates)),
        QUARANTINED_LINE_TABLE: find_archived_bad_lines(tables.export_lines),
    }
    with warehouse.load() as load:
        load.write_all(copies, "ignore", PARTITION_COLUMNS)
    erase_respondents(warehouse, tables.erasure_requests)
    totals = (F.sum(name).alias(name) for name in COUNT_COLUMN_BY_TABLE.values())
    audit_by_response = warehouse.read(ERASURE_AUDIT_TABLE).groupBy("response_id")
    counts_schema = ", ".join(
        f"{name} bigint" for name in COUNT_COLUMN_BY_TABLE.values()
    )
    remaining_counts = literal_frame(
        spark, [warehouse.row_counts(COUNT_COLUMN_BY_TABLE)], counts_schema
    )
    return audit_by_response.agg(
        F.min("requested_at").alias("requested_at"), *totals
    ).unionByName(remaining_counts, True)
