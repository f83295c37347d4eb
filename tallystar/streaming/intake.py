"""Daily exactly-once ingestion of CSV exports from the landing directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.joins import broadcast_if_small
from tallystar.plans.loading.database_load import load_database
from tallystar.plans.loading.exports import (
    stage_exports,
    build_quarantine_tables,
    build_star_tables,
)
from tallystar.questionnaire import BRIDGES, FACT_TABLE
from tallystar.sources.database import Database
from tallystar.sources.exports import EXPORT_PREFIX
from tallystar.sources.files import scratch_folder
from tallystar.sources.landing import (
    BYTES_PER_BATCH,
    LandedExports,
    read_landing_stream,
    restore_exports,
    copy_hidden_exports,
)
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import LoadTransaction, Warehouse
from tallystar.star.cleaning import Rates, drop_blanked
from tallystar.star.storage import PARTITION_COLUMNS
from tallystar.streaming.runner import (
    process_available_batches,
    get_checkpoint_location,
)

LOADED_TABLE = "LoadedExport"


def take_in_exports(
    landing: str,
    warehouse: Warehouse,
    rates: Rates,
    options: DataFrame,
    prefix: str = EXPORT_PREFIX,
    survey_year: int | None = None,
    batch_bytes: int = BYTES_PER_BATCH,
) -> None:
    """Ingest the exports that have landed since the last run, tagging fact rows and links with their ``object_key``.

    A backlog is split into loads of about ``batch_bytes`` each, oldest files first.
    """

    def write_exports(txn: LoadTransaction, exports: LandedExports) -> None:
        tables = build_star_tables(
            exports, warehouse, options, survey_year, "object_key"
        )
        tables[LOADED_TABLE] = _count_records_by_export(exports.records())
        txn.write_all(tables, partition_by=PARTITION_COLUMNS)

    _process_new_exports(landing, prefix, warehouse, rates, write_exports, batch_bytes)


def ingest_exports_to_database(
    landing: str,
    database: Database,
    state_warehouse: Warehouse,
    rates: Rates,
    prefix: str = EXPORT_PREFIX,
    use_header_names: bool = False,
    batch_bytes: int = BYTES_PER_BATCH,
) -> None:
    """Ingest new exports into a database that already contains the dimension tables.

    ``state_warehouse`` stores the checkpoints and quarantined data. The database records which exports it has
    loaded, so replaying a committed batch is idempotent.
    """

    def write_exports(txn: LoadTransaction, exports: LandedExports) -> None:
        records = exports.records()
        if database.has_table(LOADED_TABLE):
            records = records.join(
                broadcast_if_small(database.read(LOADED_TABLE)), "object_key", "anti"
            )
        load_database(
            database,
            drop_blanked(records),
            use_header_names,
            {LOADED_TABLE: _count_records_by_export(records)},
        )
        txn.write_all(build_quarantine_tables(exports))

    _process_new_exports(
        landing, prefix, state_warehouse, rates, write_exports, batch_bytes
    )


def _process_new_exports(
    landing: str,
    prefix: str,
    state_warehouse: Warehouse,
    rates: Rates,
    write_exports: Callable[[LoadTransaction, LandedExports], None],
    batch_bytes: int,
) -> None:
    """Pass new exports to ``write_exports``. Hidden files are then copied and processed in a separate stream."""
    spark = state_warehouse.spark
    copies_dir = get_checkpoint_location(state_warehouse, "hidden-exports")

    def ingest_folder(folder: str, job_name: str) -> None:
        def write_batch(txn: LoadTransaction, lines: DataFrame) -> None:
            with stage_exports(
                LandedExports.parse(lines, [folder], prefix), rates
            ) as exports:
                write_exports(txn, exports)

        process_available_batches(
            read_landing_stream(spark, folder, prefix, batch_bytes),
            state_warehouse,
            job_name,
            write_batch,
        )

    ingest_folder(landing, "intake")
    if copy_hidden_exports(spark, landing, prefix, copies_dir):
        ingest_folder(copies_dir, "hidden-intake")


def _count_records_by_export(records: DataFrame) -> DataFrame:
    return records.groupBy("object_key").agg(F.count("*").alias("records"))


def summarize_loaded_exports(warehouse: Warehouse) -> DataFrame:
    """Return the record, fact row and link counts and the total stored pay for each non-empty loaded export."""
    schema = "object_key string, records bigint, comp_total_usd double"
    fact_totals = (
        warehouse.read(FACT_TABLE, schema)
        .groupBy("object_key")
        .agg(F.count("*").alias("fact_rows"), F.sum("comp_total_usd").alias("usd_sum"))
    )
    link_counts = (
        warehouse.read(BRIDGES, schema)
        .groupBy("object_key")
        .agg(F.count("*").alias("link_rows"))
    )
    return (
        warehouse.read(LOADED_TABLE, schema)
        .join(fact_totals, "object_key", "left")
        .join(link_counts, "object_key", "left")
        .select("object_key", "records", "fact_rows", "link_rows", "usd_sum")
        .fillna(0)
    )


def daily_file_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archived exports over two simulated days plus a third with no new files, and return a load summary."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    is_first_day = F.xxhash64("object_key") < 0
    with scratch_folder(spark, "landing") as landing:
        run_ingestion = partial(
            take_in_exports, landing, warehouse, Rates(tables.rates), tables.options
        )
        for day_filter in (is_first_day, ~is_first_day):
            restore_exports(tables.export_lines.filter(day_filter), landing)
            run_ingestion()
        run_ingestion()
    return summarize_loaded_exports(warehouse)
