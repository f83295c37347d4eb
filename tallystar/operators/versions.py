"""Deduplication and SCD Type 2 history for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.joins import broadcast_if_small
from tallystar.operators.ordering import with_row_number
from tallystar.runtime import materialize

MAX_ROWS_IN_WINDOW = 10_000


def get_latest_records(
    frame: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``. Tied rows must be exact duplicates.

    Spark also applies the one-row-per-key limit before the shuffle, so hot keys do not cause skew.
    A semi or anti join on the result would be pushed below that limit; use an inner or outer join instead.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(F.desc, order_by))
    )
    return frame.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def build_scd2_history(
    frame: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    time: str,
    max_rows_in_window: int = MAX_ROWS_IN_WINDOW,
) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version of a key whenever any of ``tracked_cols`` changes.

    Returns the key, ``version_no``, the ``order_by`` columns of the version's first row, ``valid_from`` and
    ``valid_to`` derived from ``time``, ``changed_columns`` and the tracked columns. Regular keys need one shuffle
    and two windows. Hot keys with more than ``max_rows_in_window`` rows are first split into blocks of that size.
    """
    rows = frame.selectExpr(
        key,
        *order_by,
        f"{time} AS valid_from",
        f"struct({', '.join(tracked_cols)}) AS _state",
    )
    single_block = rows.selectExpr("*", "0L AS _block", "false AS _borrowed")
    output_cols = (
        key,
        "version_no",
        *order_by,
        "valid_from",
        "valid_to",
        "changed_columns",
        "_state.*",
    )
    hot_keys = materialize(
        rows.groupBy(key)
        .count()
        .filter(F.col("count") > max_rows_in_window)
        .select(key)
    )
    if hot_keys.isEmpty():
        return _versions_by_block(single_block, key, order_by, tracked_cols).select(
            *output_cols
        )

    hot_keys = broadcast_if_small(hot_keys)
    regular_versions = _versions_by_block(
        single_block.join(hot_keys, key, "anti"), key, order_by, tracked_cols
    )
    blocks = _assign_overlapping_blocks(
        rows.join(hot_keys, key, "semi"), key, order_by, max_rows_in_window
    )
    hot_key_versions = _merge_block_versions(
        materialize(_versions_by_block(blocks, key, order_by, tracked_cols)), key
    )
    return regular_versions.select(*output_cols).union(
        hot_key_versions.select(*output_cols)
    )


def _assign_overlapping_blocks(
    rows: DataFrame, key: str, order_by: Sequence[str], size: int
) -> DataFrame:
    """Deduplicate rows and assign each a ``_block``.

    The last row of each block is repeated at the start of the next one, flagged as ``_borrowed``.
    """
    row_key = [key, *order_by]
    positions = with_row_number(
        rows.select(*row_key).distinct(), [key], order_by, "_position"
    )
    primary_block = f"(_position - 1) DIV {size}"
    return (
        rows.dropDuplicates(row_key)
        .join(positions, row_key)
        .withColumn(
            "_block",
            F.expr(f"explode(sequence({primary_block}, _position DIV {size}))"),
        )
        .selectExpr(*rows.columns, "_block", f"_block > {primary_block} AS _borrowed")
    )


def _versions_by_block(
    blocks: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep rows that differ from the previous row, and assign ``version_no`` and ``valid_to`` within each block."""
    window = Window.partitionBy(key, "_block").orderBy(*order_by)
    changed_sql = ", ".join(
        f"if(_state.{name} <=> _before.{name}, NULL, '{name}')"
        for name in sorted(tracked_cols)
    )
    return (
        blocks.withColumn("_before", F.lag("_state").over(window))
        .filter("NOT (_borrowed OR _state <=> _before)")
        .withColumn(
            "changed_columns",
            F.expr(f"if(_before IS NULL, NULL, concat_ws(';', {changed_sql}))"),
        )
        .drop("_before", "_borrowed")
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                "valid_to": F.lead("valid_from").over(window),
            }
        )
    )


def _merge_block_versions(versions: DataFrame, key: str) -> DataFrame:
    """Renumber versions consecutively across blocks, closing each block's last version when the next one starts."""
    key_window = Window.partitionBy(key).orderBy("_block")
    block_stats = (
        versions.groupBy(key, "_block")
        .agg(
            F.count("*").alias("_versions"),
            F.min_by("valid_from", "version_no").alias("_start"),
        )
        .withColumns(
            {
                "_so_far": F.sum("_versions").over(key_window),
                "_next_start": F.lead("_start").over(key_window),
            }
        )
    )
    return versions.join(
        broadcast_if_small(materialize(block_stats)), [key, "_block"]
    ).withColumns(
        {
            "version_no": F.expr("int(_so_far - _versions + version_no)"),
            "valid_to": F.expr("if(version_no = _versions, _next_start, valid_to)"),
        }
    )
