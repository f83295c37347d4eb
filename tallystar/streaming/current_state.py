"""Current-state tables that track the latest version of each response, even when versions arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import item_count
from tallystar.operators.joins import bloom_prefilter, build_range_predicate
from tallystar.operators.versions import get_latest_records
from tallystar.questionnaire import LANGUAGES, LIST_COLUMNS, ROW_KEY, VERSION_ORDER
from tallystar.runtime import run_concurrently, materialize
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import LoadTransaction, Warehouse
from tallystar.star.catalog import OPTION_KEY, OPTION_KEY_TYPE, Catalog, open_catalog
from tallystar.star.cleaning import (
    VALIDATION_COLUMNS,
    Rates,
    get_latest_responses,
    with_validation_result,
)
from tallystar.star.storage import CONTRIBUTION_TABLE, LATEST_TABLE
from tallystar.streaming.runner import process_available_batches, replay

OPTION_PAY_TABLE = "OptionPay"

_ROW_SCHEMA = "response_id bigint, delivery_id bigint, line_no int"
_LATEST_SCHEMA = f"{_ROW_SCHEMA}, accepted boolean, country string, comp_total_usd double, language_count int"
# Pay is stored as a decimal so that additions and retractions do not accumulate floating-point error.
_CONTRIBUTION_SCHEMA = (
    f"{_ROW_SCHEMA}, pay decimal(9,2), links array<{OPTION_KEY_TYPE}>"
)
_OPTION_PAY_SCHEMA = "bridge string, option_id bigint, respondents bigint, total_pay decimal(38,2), mean_pay double"


class CurrentStateTable:
    """A merge-on-read table with one current row per response.

    Updates append only the changed rows, and reads return the latest version of each response. After
    ``compact_after`` updates, the table is compacted to remove superseded rows. Every write is sorted by
    ``response_id``, so selective reads can skip row groups.
    """

    def __init__(
        self, warehouse: Warehouse, table: str, schema: str, compact_after: int = 32
    ):
        self._warehouse = warehouse
        self._table = table
        self._schema = schema
        self._compact_after = compact_after

    def read(self, response_ids: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally prefiltered by ``response_ids``. The prefilter may keep extra rows."""
        df = self._warehouse.read(self._table, self._schema)
        if response_ids is not None:
            df = bloom_prefilter(
                df.filter(build_range_predicate(response_ids, "response_id")),
                response_ids,
            )
        return get_latest_records(df, "response_id", VERSION_ORDER)

    def update(self, txn: LoadTransaction, updates: DataFrame) -> None:
        """Upsert rows within a load transaction. Rows older than the stored version never become current."""
        if self._warehouse.write_count(self._table) < self._compact_after:
            txn.write(self._table, updates.orderBy("response_id"))
        else:
            compacted = get_latest_records(
                self._warehouse.read(self._table).unionByName(updates),
                "response_id",
                VERSION_ORDER,
            )
            txn.write(self._table, compacted.orderBy("response_id"), "overwrite")


def open_latest_responses_table(warehouse: Warehouse) -> CurrentStateTable:
    """Return the table maintained by :func:`track_latest`."""
    return CurrentStateTable(warehouse, LATEST_TABLE, _LATEST_SCHEMA)


def track_latest(stream: DataFrame, warehouse: Warehouse, rates: Rates) -> None:
    """Upsert each response's latest record with its ``accepted`` flag and, if accepted, its pay and language count."""
    is_accepted = F.col("accepted")
    value_cols = (
        is_accepted,
        F.col("country"),
        F.when(is_accepted, F.col("comp_total_usd")).alias("comp_total_usd"),
        F.when(is_accepted, item_count(LANGUAGES.column)).alias(LANGUAGES.count_column),
    )

    def write_batch(txn: LoadTransaction, batch: DataFrame) -> None:
        open_latest_responses_table(warehouse).update(
            txn, get_latest_records(batch, "response_id", VERSION_ORDER)
        )

    process_available_batches(
        with_validation_result(stream, rates).select(*ROW_KEY, *value_cols),
        warehouse,
        "latest",
        write_batch,
    )


def stream_latest_response(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the responses into a current-state table and return its final contents."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    responses = tables.responses.select(
        *VALIDATION_COLUMNS, "country", LANGUAGES.column
    )
    replay(
        responses, partial(track_latest, warehouse=warehouse, rates=Rates(tables.rates))
    )
    return open_latest_responses_table(warehouse).read()


def track_option_pay(
    stream: DataFrame, warehouse: Warehouse, rates: Rates, catalog: Catalog
) -> None:
    """Maintain the respondent count and mean pay per option, retracting the old contributions of corrected responses.

    Each micro-batch applies a delta to the stored totals; they are never fully recomputed.
    """
    contributions = CurrentStateTable(
        warehouse, CONTRIBUTION_TABLE, _CONTRIBUTION_SCHEMA
    )
    pay = F.expr(
        "cast(if(accepted AND comp_total_usd > 0, comp_total_usd, NULL) AS decimal(9,2)) AS pay"
    )

    def write_batch(txn: LoadTransaction, batch: DataFrame) -> None:
        incoming = materialize(
            catalog.attach_choices(
                get_latest_responses(batch, "pay"), batch.filter("pay IS NOT NULL")
            )
        )
        previous = contributions.read(incoming.select("response_id")).selectExpr(
            "response_id", "struct(*) AS old"
        )
        changes = materialize(
            incoming.join(previous, "response_id", "left").filter(
                "old IS NULL OR (delivery_id, line_no) > (old.delivery_id, old.line_no)"
            )
        )
        report = _apply_changes(
            warehouse.read(OPTION_PAY_TABLE, _OPTION_PAY_SCHEMA), changes, catalog
        )
        updates = changes.select(*ROW_KEY, "pay", catalog.option_keys().alias("links"))
        writes = [
            partial(contributions.update, txn, updates),
            partial(txn.write, OPTION_PAY_TABLE, report, "overwrite"),
        ]
        run_concurrently(warehouse.spark, writes)

    validated = with_validation_result(stream, rates).select(
        *ROW_KEY, pay, *LIST_COLUMNS
    )
    process_available_batches(validated, warehouse, "option-pay", write_batch)


def _apply_changes(
    report: DataFrame, changes: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the report with the new contributions added and the ``old`` ones retracted."""
    additions = catalog.unpack(changes).selectExpr(
        *OPTION_KEY, "1L AS respondents", "pay AS total_pay"
    )
    retractions = changes.selectExpr(
        "inline(old.links)", "-1L AS respondents", "-old.pay AS total_pay"
    )
    return (
        additions.union(retractions)
        .groupBy(*OPTION_KEY)
        .agg(
            F.sum("respondents").alias("respondents"),
            F.sum("total_pay").alias("total_pay"),
        )
        .unionByName(report.drop("mean_pay"))
        .groupBy(*OPTION_KEY)
        .agg(
            F.sum("respondents").alias("respondents"),
            F.sum("total_pay").alias("total_pay"),
        )
        .filter("respondents > 0")
        .withColumn("mean_pay", F.expr("double(total_pay) / respondents"))
    )


def read_option_pay(warehouse: Warehouse) -> DataFrame:
    """Read the report maintained by :func:`track_option_pay`."""
    return warehouse.read(OPTION_PAY_TABLE, _OPTION_PAY_SCHEMA).drop("total_pay")


def stream_option_pay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the responses into the pay-per-option report and return its final contents."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    rates = Rates(tables.rates)
    catalog = open_catalog(tables.options)
    run_stream = partial(
        track_option_pay, warehouse=warehouse, rates=rates, catalog=catalog
    )
    replay(tables.responses.select(*VALIDATION_COLUMNS, *LIST_COLUMNS), run_stream)
    return read_option_pay(warehouse)
