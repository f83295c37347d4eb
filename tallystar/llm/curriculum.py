"""Mix data sources using weights that change over the course of training.

A *schedule* lists a source's weights at evenly spaced points from the start to the end of training, linearly
interpolated. Its integral determines the source's share of the word budget, and its cumulative integral how many of
those words are scheduled by each point. Each source's documents are read in a seeded order, repeated on every pass.
A document's *position* is the number of words scheduled across all sources by the time its midpoint is reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.columns import named, row_hash, text_of, word_count
from tallystar.operators.joins import broadcast_if_small, lookup
from tallystar.operators.ordering import with_row_number
from tallystar.runtime import materialize, get_shuffle_partitions


@dataclass(frozen=True)
class Curriculum:
    """Mixing configuration. Equal-length ``schedules`` are assigned to sources round-robin.

    Sources are sorted by code point, nulls last. The mix contains ``budget`` times the corpus word count, and each
    source is read at most ``max_passes`` times.
    """

    schedules: Sequence[Sequence[float]]
    budget: float = 1.0
    max_passes: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            len({len(schedule) for schedule in self.schedules}) != 1
            or len(self.schedules[0]) < 2
        ):
            raise ValueError(
                "all schedules need the same number of weights, two at least"
            )
        if min(map(min, self.schedules)) < 0 or self.budget < 0 or self.max_passes < 1:
            raise ValueError(
                "weights and budget must not be negative, and one pass must be allowed"
            )

    @property
    def steps(self) -> int:
        return len(self.schedules[0]) - 1


def _integrate_schedule(rates: Column, progress: Column, steps: int) -> Column:
    """Integrate a schedule up to ``progress``, which ranges from 0 to 1."""
    fractions = [
        F.greatest(F.least(progress * steps - step, F.lit(1.0)), F.lit(0.0))
        for step in range(steps)
    ]
    return (
        sum(
            frac * (rates[i] + frac * (rates[i + 1] - rates[i]) / 2)
            for i, frac in enumerate(fractions)
        )
        / steps
    )


def _invert_schedule_integral(rates: Column, area: Column, steps: int) -> Column:
    """Find the earliest progress where :func:`_integrate_schedule` reaches ``area``, solving a quadratic per step."""
    progress, remaining = F.lit(0.0), area * steps
    for step in range(steps):
        start, end = rates[step], rates[step + 1]
        root = (
            2
            * remaining
            / (
                start
                + F.sqrt(
                    F.greatest(
                        start * start + 2 * (end - start) * remaining, F.lit(0.0)
                    )
                )
            )
        )
        progress += (
            F.when(remaining <= 0, 0.0)
            .when(remaining >= (start + end) / 2, 1.0)
            .otherwise(root)
        )
        remaining -= (start + end) / 2
    return progress / steps


def _with_source_targets(source_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add a ``target`` word count and ``rates`` (the schedule scaled to that area) to ``(source, source_size)`` rows.

    Budget that a source cannot supply is redistributed by weight until no target exceeds its source's capacity.
    """
    schedules = F.lit(
        [[float(weight) for weight in schedule] for schedule in curriculum.schedules]
    )
    ranked = with_row_number(source_sizes, [], ["source"], "rank")
    ranked = ranked.withColumn(
        "schedule",
        schedules[((F.col("rank") - 1) % len(curriculum.schedules)).cast("int")],
    )
    sources = materialize(
        ranked.withColumn(
            "weight",
            _integrate_schedule(F.col("schedule"), F.lit(1.0), curriculum.steps),
        )
    )

    weight = F.col("weight")
    capacity = F.col("source_size") * float(curriculum.max_passes)
    scale, prev_num_capped = 0.0, -1
    while True:
        capped = scale * weight > capacity
        remaining = curriculum.budget * F.sum("source_size") - F.sum(
            F.when(capped, capacity).otherwise(0.0)
        )
        num_capped, new_scale = sources.select(
            F.count_if(capped), F.try_divide(remaining, F.sum(F.when(~capped, weight)))
        ).first()
        if num_capped <= prev_num_capped or new_scale is None:
            break
        scale, prev_num_capped = new_scale, num_capped
    target = F.least(scale * weight, capacity)
    rates = F.transform(
        "schedule", lambda rate: F.zeroifnull(F.try_divide(rate * target, weight))
    )
    return materialize(
        sources.select(
            "source", "source_size", target.alias("target"), rates.alias("rates")
        )
    )


def _assign_positions(df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add ``source_size``, ``target`` and ``positions`` to rows with ``source``, ``size``, ``draw`` and ``tie``.

    ``draw`` is a uniform hash, so equal-width ranges split even the largest source into balanced slices. Running
    totals are computed within each slice, and only slice totals go through the per-source window.
    """
    num_slices = get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("slice", F.floor((F.col("draw") / 2.0**64 + 0.5) * num_slices))
    totals = materialize(
        df.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    )
    sources = _with_source_targets(
        totals.groupBy("source").agg(F.sum("words").alias("source_size")), curriculum
    )
    offset = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col(
        "words"
    )
    offsets = materialize(
        lookup(
            totals.select("source", "slice", offset.alias("start")),
            sources,
            ["source"],
            "slice",
        )
    )

    steps = curriculum.steps
    size = F.col("size")
    source_size = F.col("source_size")
    rate_sums = [
        F.zeroifnull(F.sum(F.col("rates")[step].cast("decimal(38, 9)")))
        for step in range(steps + 1)
    ]
    total_rates = F.lit([float(rate) for rate in sources.select(*rate_sums).first()])
    window = (
        Window.partitionBy("source", "slice")
        .orderBy("draw", "tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("middle")
    num_passes = (
        F.when(size > 0, F.ceil((F.col("target") - midpoint) / source_size))
        .otherwise(0)
        .cast("int")
    )

    def compute_position(_: Column, pass_index: Column) -> Column:
        progress_array = F.array(
            _invert_schedule_integral(
                F.col("rates"), midpoint + pass_index * source_size, steps
            )
        )
        return F.transform(
            progress_array,
            lambda progress: _integrate_schedule(total_rates, progress, steps),
        )[0]

    return (
        df.withColumn("so_far", F.sum("size").over(window))
        .join(broadcast_if_small(offsets), ["source", "slice"])
        .withColumn("middle", F.col("start") + F.col("so_far") - size / 2)
        .withColumn(
            "positions",
            F.transform(F.array_repeat(F.lit(0), num_passes), compute_position),
        )
    )


def _mixing_columns(
    docs: DataFrame, curriculum: Curriculum, key: str, text: str, source: str
) -> list[Column]:
    name = named(source).cast("string")
    return [
        F.struct(
            name.isNull().alias("unnamed"), F.coalesce(name, F.lit("")).alias("name")
        ).alias("source"),
        word_count(text).alias("size"),
        F.xxhash64(
            F.lit(curriculum.seed), named(key).cast("string"), text_of(text)
        ).alias("draw"),
        row_hash(docs).alias("tie"),
    ]


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return one row per input row, globally sorted by first position, with unselected rows last.

    The columns are ``key``, ``size`` in words, ``source_size``, the source's ``target``, the words ``taken``
    including repeats, ``source`` and ``positions``. Documents are never split, so a source can miss its target by up
    to half a document. Null is treated as its own source. Null or empty text has size 0 and is never selected.
    Duplicate rows count as separate documents. Other columns are ignored, and no text is shuffled. The result is
    deterministic regardless of partitioning.
    """
    df = materialize(
        docs.select(
            named(key).alias("key"),
            *_mixing_columns(docs, curriculum, key, text, source),
        )
    )
    planned = materialize(_assign_positions(df, curriculum).drop("rates"))
    return planned.orderBy(
        F.get("positions", 0).asc_nulls_last(), "draw", "tie"
    ).select(
        F.col("key").alias(key),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.when(~F.col("source.unnamed"), F.col("source.name")).alias("source"),
        "positions",
    )


def build_training_order(
    docs: DataFrame,
    curriculum: Curriculum,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`: each full row once per position, globally sorted by position."""
    row = F.struct(*map(named, docs.columns)).alias("row")
    planned = _assign_positions(
        docs.select(row, *_mixing_columns(docs, curriculum, key, text, source)),
        curriculum,
    )
    exploded = planned.select(
        "row", "draw", "tie", F.explode("positions").alias("position")
    )
    return exploded.orderBy("position", "draw", "tie").select("row.*")
