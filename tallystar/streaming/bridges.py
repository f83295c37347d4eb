"""Streaming appends to the bridge tables, with links deduplicated across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions import bitsets
from tallystar.functions.planning import constant_array
from tallystar.operators.joins import bloom_prefilter
from tallystar.questionnaire import BRIDGE_NAMES, BRIDGES, LINK_COLUMNS, LIST_COLUMNS
from tallystar.runtime import materialize, tuned
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import LoadTransaction, Warehouse
from tallystar.star.catalog import Catalog, open_catalog
from tallystar.star.cleaning import VALIDATION_COLUMNS, Rates, filter_accepted
from tallystar.star.storage import LINK_SCHEMA
from tallystar.streaming.runner import process_available_batches, replay

_SET_KEY = ("response_id", "block")
# Spark's correctness check rejects chained aggregations, because the second sees every update from the first and a
# watermark could drop some. Disabling it is safe here: those updates are needed, and there is no watermark.
_CHAINED_AGG_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def append_unseen_links(
    stream: DataFrame, warehouse: Warehouse, rates: Rates, catalog: Catalog
) -> None:
    """Append the links from accepted rows that are not already in the bridge tables.

    The state store tracks previously seen links, so the cost of a micro-batch is proportional to its input.
    The bridge tables are read only if other jobs have also written to them.
    """

    def write_batch(txn: LoadTransaction, new_links: DataFrame) -> None:
        if warehouse.write_count(BRIDGES) > warehouse.load_count("bridges-"):
            new_links = materialize(new_links)
            existing_links = bloom_prefilter(
                warehouse.read(BRIDGES), new_links.select("response_id")
            )
            new_links = new_links.join(existing_links, list(LINK_COLUMNS), "anti")
        txn.write(BRIDGES, new_links, partition_by="bridge")

    links = catalog.matched_items(filter_accepted(stream, rates), "response_id")
    bridges = list(
        dict.fromkeys(
            [*BRIDGE_NAMES, *(question.bridge for question in catalog.questions)]
        )
    )
    with tuned(stream.sparkSession, _CHAINED_AGG_SETTINGS):
        process_available_batches(
            _deduplicate_links(links, bridges), warehouse, "bridges", write_batch
        )


def _deduplicate_links(links: DataFrame, bridges: Sequence[str]) -> DataFrame:
    """Emit each link once, in the micro-batch where it first appears.

    State store lookups are expensive, so links share a state entry: one bitset per response and block of 64 option
    ids, with one 64-bit word per bridge. Unlike catalog slots, these bit positions remain stable when options are
    added between runs.
    """
    bridge_names = constant_array(bridges, "string")
    width = 64 * len(bridges)
    slot = (F.array_position(bridge_names, F.col("bridge")) - 1) * 64 + F.expr(
        "coalesce(option_id & 63, 0)"
    )
    slots_df = links.select(
        "response_id",
        F.shiftright("option_id", 6).alias("block"),
        slot.cast("int").alias("slot"),
    )
    return bitsets.explode_members(
        _get_added_slots(slots_df, width), "added", width
    ).select(
        bridge_names[F.shiftright("slot", 6)].alias("bridge"),
        "response_id",
        F.expr("shiftleft(block, 6) + (slot & 63) AS option_id"),
    )


def _get_added_slots(slots_df: DataFrame, width: int) -> DataFrame:
    """Return the newly ``added`` slots for each bitset that grew in the current micro-batch.

    The first aggregation builds the cumulative bitset and combines hot keys map-side, before the shuffle. The second
    collects the distinct versions of that bitset. Each version is a strict superset of the previous one, so duplicate
    rows do not grow the state.
    """
    return (
        slots_df.groupBy(*_SET_KEY)
        .agg(
            bitsets.collect_bitset("slot", width).alias("seen"),
            F.count("*").alias("arrivals"),
        )
        .withColumn("unseen", width - bitsets.count_among("seen", range(width)))
        .groupBy(*_SET_KEY)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(unseen, seen))).seen AS newest_first"
            ),
            F.expr(
                "min(struct(unseen, arrivals)).arrivals = max(arrivals) AS has_grown"
            ),
        )
        .filter("has_grown")
        .withColumn("now", F.get("newest_first", 0))
        .withColumn(
            "before", F.coalesce(F.get("newest_first", 1), bitsets.empty(width))
        )
        .select(*_SET_KEY, bitsets.difference("now", "before", width).alias("added"))
    )


def stream_distinct_bridges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the responses into the bridge tables and return the stored links."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    rates = Rates(tables.rates)
    catalog = open_catalog(tables.options)
    run_stream = partial(
        append_unseen_links, warehouse=warehouse, rates=rates, catalog=catalog
    )
    replay(tables.responses.select(*VALIDATION_COLUMNS, *LIST_COLUMNS), run_stream)
    return warehouse.read(BRIDGES, LINK_SCHEMA)
