"""Streaming monitors for an open survey wave: daily funnel metrics and alerts for items missing from the dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.questionnaire import LIST_COLUMNS, ROW_KEY, VERSION_ORDER
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import LoadTransaction, Warehouse
from tallystar.star.cleaning import (
    VALIDATION_COLUMNS,
    Rates,
    is_late,
    with_validation_result,
)
from tallystar.star.items import find_unmatched_items
from tallystar.streaming.runner import (
    process_available_batches,
    deduplicate_stream,
    replay,
)

FUNNEL_TABLE = "DailyFunnel"
ALERT_TABLE = "NewItemAlert"

_STAGES = ("received", "qualified", "accepted", "late")
_FUNNEL_SCHEMA = f"submit_date date, {', '.join(f'{stage} bigint' for stage in _STAGES)}, usd double, mean_usd double"
_ITEM_KEY = ["dimension", "item"]
_ALERT_SCHEMA = "dimension string, item string, responses_at_alert bigint"


def track_funnel(stream: DataFrame, warehouse: Warehouse, rates: Rates) -> None:
    """Deduplicate the stream and incrementally update the funnel totals for each submission date."""
    validated_df = with_validation_result(stream, rates).select(
        *VERSION_ORDER,
        F.expr("date(coalesce(submitted_at, landed_at)) AS submit_date"),
        "qualified",
        "accepted",
        is_late().alias("late"),
        F.expr("if(accepted, comp_total_usd, 0) AS usd"),
    )

    def write_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        totals_df = (
            batch_df.withColumn("received", F.lit(True))
            .selectExpr(
                "submit_date",
                *(f"bigint({stage}) AS {stage}" for stage in _STAGES),
                "usd",
            )
            .unionByName(warehouse.read(FUNNEL_TABLE, _FUNNEL_SCHEMA).drop("mean_usd"))
            .groupBy("submit_date")
            .agg(
                *(F.expr(f"sum({metric}) AS {metric}") for metric in (*_STAGES, "usd"))
            )
        )
        load.write(
            FUNNEL_TABLE,
            totals_df.withColumn("mean_usd", F.try_divide("usd", "accepted")),
            "overwrite",
        )

    process_available_batches(
        deduplicate_stream(validated_df), warehouse, "funnel", write_batch
    )


def read_funnel(warehouse: Warehouse) -> DataFrame:
    """Return the daily totals maintained by :func:`track_funnel`."""
    return warehouse.read(FUNNEL_TABLE, _FUNNEL_SCHEMA).drop("usd")


def stream_daily_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the responses into daily counts of rows received, qualified, accepted and late."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    responses_df = tables.responses.select(
        *VALIDATION_COLUMNS, "submitted_at", "landed_at"
    )
    replay(
        responses_df,
        partial(track_funnel, warehouse=warehouse, rates=Rates(tables.rates)),
    )
    return read_funnel(warehouse)


def watch_new_items(
    stream: DataFrame, warehouse: Warehouse, options: DataFrame, threshold: int = 5
) -> None:
    """Append one alert per unmatched item as soon as it appears in ``threshold`` distinct responses.

    Mentions and their counts are stored as keyed state, so a micro-batch updates only the items it contains.
    """

    def write_batch(load: LoadTransaction, batch_df: DataFrame) -> None:
        load.write(
            ALERT_TABLE,
            materialize(batch_df).join(read_alerts(warehouse), _ITEM_KEY, "anti"),
        )

    mentions_df = (
        find_unmatched_items(stream, options, "response_id")
        .select(*_ITEM_KEY, "response_id")
        .dropDuplicates()
    )
    counts_df = mentions_df.groupBy(*_ITEM_KEY).agg(
        F.count("*").alias("responses_at_alert")
    )
    process_available_batches(
        counts_df.filter(F.col("responses_at_alert") >= threshold),
        warehouse,
        "new-items",
        write_batch,
    )


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all alerts written by :func:`watch_new_items`."""
    return warehouse.read(ALERT_TABLE, _ALERT_SCHEMA)


def stream_new_item_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the responses through the new-item monitor and return the resulting alerts."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    responses_df = tables.responses.select(*ROW_KEY, *LIST_COLUMNS)
    replay(
        responses_df,
        partial(watch_new_items, warehouse=warehouse, options=tables.options),
    )
    return read_alerts(warehouse)
