"""Raking (iterative proportional fitting): compute weights that match target marginal totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import fits_broadcast, salted_join
from tallystar.runtime import materialize
from tallystar.sources.files import staging


def rake(
    cells: DataFrame, group_col: str, variables: Sequence[str], num_iterations: int
) -> DataFrame:
    """Add a per-member ``weight`` to each cell, fitted separately for each value of ``group_col``.

    ``cells`` must be materialized, with one row per group and combination of values. Each row has a ``members``
    count and, per variable, ``<variable>_target``: the target marginal total for the cell's value. Each iteration
    scales the weights to each variable's targets in turn. A weight is the product of one factor per variable, so
    each step rewrites only one factor table, never the cells.
    """
    factors: dict[str, DataFrame] = {}
    use_broadcast: dict[str, bool] = {}

    def apply_factors(exclude: str | None = None) -> DataFrame:
        rows = cells.withColumns(
            {"weight": F.lit(1.0), "_cell": F.xxhash64(*variables)}
        )
        for name in (name for name in factors if name != exclude):
            keys, table = [group_col, name], factors[name]
            rows = (
                rows.join(F.broadcast(table), keys)
                if use_broadcast[name]
                else salted_join(rows, table, keys, "_cell")
            )
            rows = rows.withColumn("weight", F.expr("weight * _factor")).drop("_factor")
        return rows.drop("_cell")

    with staging(cells.sparkSession) as stage:
        for variable in list(variables) * num_iterations:
            factor = F.expr(
                f"max({variable}_target) / sum(weight * members) AS _factor"
            )
            factors[variable] = stage(
                apply_factors(exclude=variable).groupBy(group_col, variable).agg(factor)
            )
            if variable not in use_broadcast:
                use_broadcast[variable] = fits_broadcast(factors[variable])
        return materialize(apply_factors())
