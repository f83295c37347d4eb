"""Bootstrap confidence intervals for median pay.

Resampling n sorted values is equivalent to drawing n uniform ranks, and the median depends only on the middle
one or two order statistics. These follow a Beta distribution and can be sampled directly, so each resample
needs two random numbers instead of a copy of the data (Schultzberg and Ankargren, "Resampling-free bootstrap
inference for quantiles", 2022).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import is_answered
from tallystar.operators.batches import matrix_to_list_array, map_batches
from tallystar.operators.joins import lookup
from tallystar.operators.quantiles import rank_distinct_values
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.star.stored import get_paid_respondents


def sample_median_ranks(
    size: int, num_resamples: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the 0-based ranks, in the original sample, of each resample's lower and upper middle values."""
    middle = (size + 1) // 2
    lower = rng.beta(middle, size - middle + 1, num_resamples)
    upper = (
        lower
        if size % 2
        else lower + (1 - lower) * rng.beta(1, size - middle, num_resamples)
    )
    return np.minimum(
        (np.column_stack([lower, upper]) * size).astype(np.int64), size - 1
    )


def bootstrap_median_intervals(
    fact: DataFrame,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    min_respondents: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Compute median pay and its percentile bootstrap interval for each country with enough respondents."""
    paid = materialize(
        get_paid_respondents(fact, "country")
        .filter(is_answered("country"))
        .select("country", "pay")
    )
    countries = (
        paid.groupBy("country")
        .count()
        .filter(F.col("count") >= min_respondents)
        .withColumn("seed", F.shiftrightunsigned(F.xxhash64("country", F.lit(seed)), 1))
    )

    def sample_batch_ranks(batch: pa.RecordBatch) -> list:
        """Return each country's two median ranks for the original sample, followed by two per resample."""
        ranks = [
            np.append(
                [(size - 1) // 2, size // 2],
                sample_median_ranks(
                    size, num_resamples, np.random.default_rng(country_seed)
                ),
            )
            for size, country_seed in zip(
                batch["count"].to_pylist(), batch["seed"].to_pylist(), strict=True
            )
        ]
        return [batch["country"], matrix_to_list_array(np.stack(ranks))]

    sampled_ranks = materialize(
        map_batches(
            countries, sample_batch_ranks, "country string, ranks array<bigint>"
        )
    )
    # The sampled ranks span only a few times the square root of the country's sample size.
    rank_bounds = sampled_ranks.selectExpr(
        "country", "array_min(ranks) AS low", "array_max(ranks) AS high"
    )
    pay_at_rank = (
        lookup(
            rank_distinct_values(paid, ["country"], "pay"),
            rank_bounds,
            ["country"],
            salt_by="pay",
        )
        .filter("below <= high AND below + copies > low")
        .withColumn(
            "rank",
            F.expr(
                "explode(sequence(greatest(below, low), least(below + copies - 1, high)))"
            ),
        )
    )
    tail_prob = (1 - confidence) / 2
    return (
        sampled_ranks.selectExpr("country", "posexplode(ranks) AS (place, rank)")
        .join(pay_at_rank, ["country", "rank"])
        .groupBy(
            "country",
            F.col("group_size").alias("respondents"),
            F.expr("place DIV 2 AS resample"),
        )
        .agg(F.avg("pay").alias("median"))
        .groupBy("country", "respondents")
        .agg(
            F.expr("max(median) FILTER (WHERE resample = 0) AS median_pay"),
            F.expr(
                f"percentile(median, {tail_prob}D) FILTER (WHERE resample > 0) AS ci_low"
            ),
            F.expr(
                f"percentile(median, {1 - tail_prob}D) FILTER (WHERE resample > 0) AS ci_high"
            ),
        )
    )


def bootstrap_pay_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each country's median pay. Results are deterministic."""
    return bootstrap_median_intervals(Tables(spark, data_dir).stored_respondents)
