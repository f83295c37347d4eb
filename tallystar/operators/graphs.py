"""Connected components and chain following, each in a logarithmic number of steps, and PageRank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import fits_broadcast, lookup, salted_join
from tallystar.runtime import materialize
from tallystar.sources.files import staged

# After so many steps the edges pass through Parquet, which replaces their estimated size by the measured one.
_STEPS_PER_MEASUREMENT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges ``(node, parent)``, where ``parent < node``, with its ``component``.

    The label is the component's least node. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = materialize(edges.select("node", "parent").distinct())
    steps = 0
    while not _is_star_forest(edges):
        # Neither step adds edges, so this one measurement bounds the tables that both of them join.
        small = fits_broadcast(edges)
        edges = materialize(_small_star(_large_star(edges, small), small))
        steps += 1
        if steps % _STEPS_PER_MEASUREMENT == 0:
            with staged(edges) as measured:
                edges = materialize(measured)
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that has a parent has no other edge."""
    ends = edges.selectExpr("stack(2, node, true, parent, false) AS (node, has_parent)")
    tangled = F.expr("bool_or(has_parent) AND count(*) > 1 AS tangled")
    return ends.groupBy("node").agg(tangled).filter("tangled").isEmpty()


def _with_min_parent(edges: DataFrame, end: str, small: bool) -> DataFrame:
    """Add ``lowest``: the least parent of the edge's given end, or null if it has none."""
    lowest = (
        edges.groupBy(F.col("node").alias("_end"))
        .agg(F.min("parent").alias("lowest"))
        .toDF(end, "lowest")
    )
    if small:
        return edges.join(F.broadcast(lowest), end, "left")
    return salted_join(
        edges,
        lowest,
        [end],
        salt_by="node" if end == "parent" else "parent",
        how="left",
    )


def _large_star(edges: DataFrame, small: bool) -> DataFrame:
    """Move every edge on to the least parent of its parent."""
    moved = _with_min_parent(edges, "parent", small)
    return moved.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    """Hang every node, and all its other parents, on its least parent."""
    moved = _with_min_parent(edges, "node", small)
    return moved.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """``(node, score)`` for weighted edges ``(node, target, weight)`` between the given nodes, by power iteration.

    What does not flow along an edge, from dead ends too, lands evenly on all nodes. The iteration ends when a step
    moves less than ``tolerance`` of the total score, which shrinks by ``damping`` or faster with every step.
    """
    edges = materialize(edges)
    count = max(nodes.count(), 1)
    totals = materialize(edges.groupBy("node").agg(F.sum("weight").alias("total")))
    shares = lookup(edges, totals, ["node"], "target").selectExpr(
        "node", "target", "weight / total AS share"
    )
    shares = materialize(shares)
    small = fits_broadcast(nodes)
    scores = nodes.withColumn("score", F.lit(1 / count))
    moved = 1.0
    while moved > tolerance:
        sent = (
            shares.join(F.broadcast(scores), "node")
            if small
            else salted_join(shares, scores, ["node"], "target")
        )
        inflow = sent.selectExpr(
            "target AS node", f"{damping}D * score * share AS inflow", "0D AS before"
        )
        step = inflow.union(scores.selectExpr("node", "0D", "score")).groupBy("node")
        step = materialize(
            step.agg(F.sum("inflow").alias("inflow"), F.sum("before").alias("before"))
        )
        gap = "inflow - before"
        flowed, least, most = (
            step.selectExpr("sum(inflow)", f"min({gap})", f"max({gap})")
            .fillna(0)
            .first()
        )
        scores = step.select(
            "node", (F.col("inflow") + (1 - flowed) / count).alias("score")
        )
        # The changes add up to zero, so their range bounds each of them.
        moved = count * (most - least) / 2
    return scores


def resolve_chains(steps: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow the steps ``(scope..., source, target, arrived)``, one per source, until one has ``arrived``.

    Returns the scope, ``source``, final ``target`` and ``hops`` of the chains that do arrive; dead ends and
    cycles give nothing. Every pass doubles the reach, and the first pass that completes no chain is the last.
    """
    paths = materialize(
        steps.selectExpr(*scope, "source", "target", "arrived", "1 AS hops")
    )
    reach = 1
    while True:
        onward = paths.selectExpr(
            *scope, "source AS target", "struct(target, arrived, hops) AS next"
        )
        extended = (
            paths.filter("NOT arrived")
            .join(onward, [*scope, "target"])
            .selectExpr(
                *scope,
                "source",
                "next.target",
                "next.arrived",
                "hops + next.hops AS hops",
            )
        )
        paths = materialize(
            paths.filter("arrived").unionByName(extended).hint("rebalance")
        )
        if paths.filter(f"arrived AND hops > {reach}").isEmpty():
            return paths.filter("arrived").drop("arrived")
        reach *= 2
