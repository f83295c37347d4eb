"""Distributed row numbering for groups that are too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.runtime import materialize


def with_row_number(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by``, which must have no ties within a group.

    Range partitioning splits large groups. Each partition numbers its own rows, and the window runs only over
    per-partition counts. The sorted data is materialized so that task retries cannot change the numbering.
    """
    partitioned = materialize(
        frame.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_piece": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_piece"))
    offsets = (
        partitioned.groupBy(*keys, "_piece")
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(
            *keys, "_piece", (cumulative_count - F.col("_last_row")).alias("_shift")
        )
    )
    row_number = F.col("_row") + F.col("_shift")
    return partitioned.join(offsets, [*keys, "_piece"]).select(
        *frame.columns, row_number.alias(output_col)
    )
