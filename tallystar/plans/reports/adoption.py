"""Option adoption reports: country rankings, yearly trends, AI stances and cohort selection."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.cells import label
from tallystar.operators.frames import collect_bounded
from tallystar.questionnaire import QUESTIONS
from tallystar.runtime import materialize
from tallystar.star.catalog import OPTION_KEY, Catalog, open_catalog
from tallystar.star.stored import StarSchema, get_current_respondents
from tallystar.star.tallies import aggregate_by_bridge, aggregate_by_option

# Maps the output count column for each AI workflow stance to the question that records it.
STANCES = {
    "using_only": QUESTIONS["ai_tool_using"],
    "interested_only": QUESTIONS["ai_tool_interested"],
    "not_interested_only": QUESTIONS["ai_tool_not_interested"],
}

Options = Collection[tuple[str, int]]


def _rank_within(*keys: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("respondents"), "option_id")
    )


def rank_options_by_country(star: StarSchema, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most selected options per country and bridge, with their country and global shares.

    Shares are relative to respondents who selected any option in the bridge. Ties go to the lower option id.
    """
    catalog = open_catalog(star.options)
    choice_sets = materialize(
        star.with_choices(catalog, get_current_respondents(star.fact, label("country")))
    )
    option_counts = aggregate_by_option(catalog, choice_sets, ["country"])
    bridge_counts = aggregate_by_bridge(catalog, choice_sets, ["country"])
    return (
        option_counts.withColumn("place", _rank_within("country", "bridge"))
        .filter(F.col("place") <= top_n)
        .join(bridge_counts, ["country", "bridge"])
        .join(
            option_counts.groupBy(*OPTION_KEY).agg(
                F.sum("respondents").alias("world_users")
            ),
            OPTION_KEY,
        )
        .join(
            bridge_counts.groupBy("bridge").agg(
                F.sum("bridge_respondents").alias("world_answered")
            ),
            "bridge",
        )
        .selectExpr(
            "country",
            "bridge",
            "place",
            "option_id",
            "option_name",
            "respondents",
            "respondents / bridge_respondents AS share",
            "world_users / world_answered AS world_share",
        )
    )


def top_options_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most used options for each country and bridge."""
    return rank_options_by_country(StarSchema.read(spark, data_dir))


def compute_adoption_by_year(star: StarSchema) -> DataFrame:
    """Compute each option's share and rank within its bridge per survey year, with the previous year's values.

    Options that no respondent selected are included.
    """
    catalog = open_catalog(star.options)
    choice_sets = materialize(
        star.with_choices(catalog, get_current_respondents(star.fact, "survey_year"))
    )
    option_counts = aggregate_by_option(catalog, choice_sets, ["survey_year"]).drop(
        "option_name"
    )
    rank_window = Window.partitionBy("survey_year", "bridge").orderBy(
        F.desc("respondents")
    )
    previous_year_window = (
        Window.partitionBy(*OPTION_KEY)
        .orderBy(F.col("survey_year").cast("long"))
        .rangeBetween(-1, -1)
    )
    return (
        aggregate_by_bridge(catalog, choice_sets, ["survey_year"])
        .join(catalog.table, "bridge")
        .join(option_counts, ["survey_year", *OPTION_KEY], "left")
        .fillna(0, "respondents")
        .select(
            *OPTION_KEY,
            "survey_year",
            "option_name",
            "respondents",
            F.expr("respondents / bridge_respondents AS share"),
            F.rank().over(rank_window).alias("year_rank"),
        )
        .withColumn("previous_share", F.max("share").over(previous_year_window))
        .withColumn("previous_rank", F.max("year_rank").over(previous_year_window))
    )


def option_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year trends in technology adoption."""
    return compute_adoption_by_year(StarSchema.read(spark, data_dir))


def count_workflow_stances(star: StarSchema) -> DataFrame:
    """Count respondents with each single AI stance, and with mixed stances, per survey year and workflow step."""
    catalog = open_catalog(star.options, list(STANCES.values()))
    choices = catalog.unpack(
        star.with_choices(catalog, get_current_respondents(star.fact, "survey_year"))
    )
    single_stance_exprs = (
        f"count_if(stances = {1 << n}) AS {name}" for n, name in enumerate(STANCES)
    )
    bitmask_cases = " ".join(
        f"WHEN '{question.bridge}' THEN {1 << n}"
        for n, question in enumerate(STANCES.values())
    )
    return (
        choices.groupBy("response_id", "survey_year", "option_id")
        .agg(F.expr(f"bit_or(CASE bridge {bitmask_cases} END) AS stances"))
        .groupBy("survey_year", "option_id")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS respondents",
                    *single_stance_exprs,
                    "count_if(bit_count(stances) > 1) AS mixed",
                ],
            )
        )
        .withColumn("bridge", F.lit(STANCES["using_only"].bridge))
        .join(catalog.table, OPTION_KEY)
        .select(
            "survey_year", "option_id", "option_name", "respondents", *STANCES, "mixed"
        )
    )


def ai_workflow_stances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many respondents use, are interested in or are not interested in AI for each workflow step."""
    return count_workflow_stances(StarSchema.read(spark, data_dir))


def select_cohort(
    catalog: Catalog,
    choice_sets: DataFrame,
    all_of: Options,
    any_of: Options,
    none_of: Options,
) -> DataFrame:
    """Return rows whose ``choices`` contain all of ``all_of``, at least one of ``any_of`` and none of ``none_of``.

    Options are ``(bridge, option_id)`` pairs. The output replaces ``choices`` with ``any_of_chosen``, the number
    of ``any_of`` options selected.
    """
    return (
        choice_sets.filter(
            (catalog.count_among(all_of) == len(set(all_of)))
            & (catalog.count_among(none_of) == 0)
        )
        .withColumn("any_of_chosen", catalog.count_among(any_of).cast("long"))
        .filter("any_of_chosen > 0")
        .drop("choices")
    )


def select_mainstream_cohort(star: StarSchema, top_n_databases: int = 3) -> DataFrame:
    """Select users of the top language, top operating system and any top-N database, but not the top cloud platform."""
    columns = (
        "language_worked",
        "op_sys_professional",
        "database_worked",
        "platform_worked",
    )
    catalog = open_catalog(star.options, [QUESTIONS[column] for column in columns])
    choice_sets = materialize(
        star.with_choices(
            catalog, get_current_respondents(star.fact, "country", "comp_total_usd")
        )
    )
    ranked = aggregate_by_option(catalog, choice_sets, []).withColumn(
        "place", _rank_within("bridge")
    )
    top_options = collect_bounded(
        ranked.filter(F.col("place") <= top_n_databases),
        top_n_databases * len(columns),
        "leading options",
    )

    def get_top_options(column: str, top_n: int = 1) -> list[tuple[str, int]]:
        bridge = QUESTIONS[column].bridge
        return [
            (bridge, row.option_id)
            for row in top_options
            if row.bridge == bridge and row.place <= top_n
        ]

    return select_cohort(
        catalog,
        choice_sets,
        all_of=get_top_options("language_worked")
        + get_top_options("op_sys_professional"),
        any_of=get_top_options("database_worked", top_n_databases),
        none_of=get_top_options("platform_worked"),
    )


def option_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select respondents by options across bridges, as a dashboard filter does."""
    return select_mainstream_cohort(StarSchema.read(spark, data_dir))
