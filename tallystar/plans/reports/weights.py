"""Raking weights that give every survey wave the same respondent mix, so that waves are comparable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import label
from tallystar.operators.joins import lookup
from tallystar.operators.raking import rake
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.star.catalog import OPTION_KEY, open_catalog
from tallystar.star.stored import StarSchema, get_current_respondents
from tallystar.star.tallies import aggregate_by_bridge, aggregate_by_option

RAKED_VARIABLES = ("country", "age", "dev_type")

# The z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def compute_wave_weights(
    fact: DataFrame, variables: Sequence[str] = RAKED_VARIABLES, iterations: int = 10
) -> DataFrame:
    """Compute respondent weights by raking each wave to the pooled marginals of all waves.

    Respondents with the same values share a weight, so raking runs on cell counts rather than individual rows.
    """
    group_cols = ["survey_year", *variables]
    respondents = materialize(
        get_current_respondents(fact, "survey_year", *map(label, variables))
    )
    counts = respondents.groupBy(*group_cols).agg(F.count("*").alias("members"))
    cells = counts
    for variable in variables:
        cells = cells.join(
            _compute_target_marginals(counts, variable), ["survey_year", variable]
        )
    weights = rake(materialize(cells), "survey_year", variables, iterations).select(
        *group_cols, "weight"
    )
    return lookup(respondents, weights, group_cols, salt_by="response_id").select(
        "response_id", "survey_year", "weight"
    )


def _compute_target_marginals(counts: DataFrame, variable: str) -> DataFrame:
    """Return the pooled count across all waves of each value present in a wave, scaled to that wave's size."""
    wave_counts = counts.groupBy("survey_year", variable).agg(
        F.sum("members").alias("in_wave")
    )
    pooled = wave_counts.withColumn(
        "pooled", F.expr(f"sum(in_wave) OVER (PARTITION BY {variable})")
    )
    scale_factors = pooled.groupBy("survey_year").agg(
        F.expr("sum(in_wave) / sum(pooled) AS scale")
    )
    return pooled.join(scale_factors, "survey_year").selectExpr(
        "survey_year", variable, f"pooled * scale AS {variable}_target"
    )


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each wave's respondents to common marginal distributions of country, age and role."""
    return compute_wave_weights(Tables(spark, data_dir).stored_respondents)


def compute_weighted_adoption(star: StarSchema) -> DataFrame:
    """Compute each selected option's unweighted and weighted share of the question's respondents, per wave.

    Unequal weights reduce precision. ``effective_respondents`` is Kish's effective sample size (the size of
    an equally precise unweighted sample), and the 95% ``margin`` of error is based on it.
    """
    catalog = open_catalog(star.options)
    weights = compute_wave_weights(star.fact).withColumn(
        "square", F.expr("weight * weight")
    )
    choice_sets = materialize(star.with_choices(catalog, weights))
    return (
        aggregate_by_option(catalog, choice_sets, ["survey_year"], sums=["weight"])
        .join(
            aggregate_by_bridge(
                catalog, choice_sets, ["survey_year"], sums=["weight", "square"]
            ),
            ["survey_year", "bridge"],
        )
        .selectExpr(
            *OPTION_KEY,
            "survey_year",
            "option_name",
            "respondents",
            "respondents / bridge_respondents AS share",
            "if(respondents = bridge_respondents, 1, weight / bridge_weight) AS weighted_share",
            "bridge_weight * bridge_weight / bridge_square AS effective_respondents",
        )
        .withColumn(
            "margin",
            _Z_95
            * F.expr(
                "sqrt(weighted_share * (1 - weighted_share) / effective_respondents)"
            ),
        )
    )


def weighted_option_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report adoption per wave using raking weights, to separate real trends from changes in respondent mix."""
    return compute_weighted_adoption(StarSchema.read(spark, data_dir))
