"""Exact ranks and quantiles for groups of any size.

Spark's ``percentile`` and ranking windows shuffle an entire group to one task. This module instead bins values
into narrow buckets (``_slice``). Only per-bucket totals go to a single task; duplicate values are aggregated
into counts and then sorted within each bucket. Group keys and values must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.joins import fits_broadcast
from tallystar.runtime import materialize

SLICES_PER_UNIT = 64

Slicer = Callable[[str], Column]


def ratio_slices(value: str) -> Column:
    """Assign positive values to log-scale buckets that are 1.6% wide.

    For pay up to one million, a bucket holds at most 1.6 million distinct values at cent precision.
    """
    return F.expr(f"floor(ln({value}) * {SLICES_PER_UNIT})")


def even_slices(value: str) -> Column:
    """Assign values that are already log-transformed to equal-width buckets."""
    return F.expr(f"floor({value} * {SLICES_PER_UNIT})")


def rank_distinct_values(
    frame: DataFrame, keys: Sequence[str], value: str, bucket_fn: Slicer = ratio_slices
) -> DataFrame:
    """Return one row per group and distinct value.

    Each row has the value's count (``copies``), the number of rows with a smaller value (``below``) and ``group_size``.
    """
    counts = _count_values(frame.select(*keys, value, bucket_fn(value).alias("_slice")))
    return _join_slices_and_rank(
        counts, _summarize_slices(counts, keys, value, "copies"), keys, value
    ).drop("_slice", "mean")


def exact_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    bucket_fn: Slicer = ratio_slices,
    few_groups: bool = False,
) -> DataFrame:
    """Return each group's ``group_size``, ``mean`` and one column per quantile, using linear interpolation.

    Only buckets containing a target rank are sorted. They are computed eagerly; if they can be broadcast, the
    remaining values are never shuffled. Set ``few_groups`` only if the number of groups is known to be small: it
    skips materializing the buckets and checking their size. ``frame`` is read twice.
    """
    bucketed = frame.select(*keys, value, bucket_fn(value).alias("_slice"))
    positions = {
        name: f"({quantile!r}D * (group_size - 1))"
        for name, quantile in quantiles.items()
    }
    contains_target_rank = " OR ".join(
        f"(_before <= ceil({position}) AND floor({position}) < _before + _size)"
        for position in positions.values()
    )
    target_buckets = _summarize_slices(bucketed, keys, value, "1L").filter(
        contains_target_rank
    )
    if not few_groups:
        target_buckets = materialize(target_buckets)
    if few_groups or fits_broadcast(target_buckets):
        ranked = _with_rank(
            _count_values(
                bucketed.join(F.broadcast(target_buckets), [*keys, "_slice"])
            ),
            keys,
            value,
        )
    else:
        ranked = _join_slices_and_rank(
            _count_values(bucketed), target_buckets, keys, value
        )

    def interpolate(name: str, position: str) -> Column:
        low, high = (
            f"max({value}) FILTER (WHERE below <= {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{low} + ({high} - {low}) * ({position} - floor({position})) AS {name}"
        )

    return ranked.groupBy(*keys, "group_size").agg(
        F.max("mean").alias("mean"),
        *(interpolate(name, position) for name, position in positions.items()),
    )


def _count_values(bucketed: DataFrame) -> DataFrame:
    return bucketed.groupBy(*bucketed.columns).agg(F.count("*").alias("copies"))


def _summarize_slices(
    bucketed: DataFrame, keys: Sequence[str], value: str, count_sql: str
) -> DataFrame:
    """Return each bucket's row count (``_size``) and row offset (``_before``), with its group's size and mean."""
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("_size").over(group_window)
    return (
        bucketed.groupBy(*keys, "_slice")
        .agg(
            F.expr(f"sum({count_sql}) AS _size"),
            F.expr(f"sum({count_sql} * {value}) AS _sum"),
        )
        .select(
            *keys,
            "_slice",
            "_size",
            (
                F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_size")
            ).alias("_before"),
            group_size.alias("group_size"),
            (F.sum("_sum").over(group_window) / group_size).alias("mean"),
        )
    )


def _join_slices_and_rank(
    counts: DataFrame, buckets: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    return _with_rank(counts.join(buckets, [*keys, "_slice"]), keys, value)


def _with_rank(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*keys, "_slice").orderBy(value)
    )
    return counts.withColumn(
        "below", F.expr("_before - copies") + cumulative_count
    ).drop("_before", "_size")
