"""Public release of respondent-level microdata, with k-anonymity enforced on the quasi-identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import label
from tallystar.operators.frames import union_all
from tallystar.operators.joins import lookup
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.stored import get_paid_respondents

RELEASE_TABLE = "PublicRelease"
LEVEL_TABLE = "PublicReleaseLevel"
# Listed in suppression order.
QUASI_IDENTIFIERS = ("org_size", "ed_level", "dev_type", "age", "country")
OPINION_COLUMNS = ("ai_select", "ai_sent", "ai_acc", "ai_complex", "ai_threat")
PAY_BAND_WIDTH = 10_000


def with_suppression_level(respondents: DataFrame, min_group_size: int) -> DataFrame:
    """Add ``hidden_answers``, the number of quasi-identifiers to suppress for each respondent.

    Each level suppresses one more and regroups only the undersized groups, until they reach ``min_group_size``.
    A level above the number of quasi-identifiers means that the respondent is withheld. Levels are computed
    on pre-aggregated group counts.
    """
    group_cols = ["survey_year", *QUASI_IDENTIFIERS]
    undersized = [
        materialize(
            respondents.groupBy(*group_cols)
            .count()
            .filter(F.col("count") < min_group_size)
        )
    ]
    for level in range(1, len(QUASI_IDENTIFIERS) + 1):
        retained_cols = ["survey_year", *QUASI_IDENTIFIERS[level:]]
        sizes = undersized[-1].groupBy(*retained_cols).agg(F.sum("count").alias("size"))
        undersized.append(
            materialize(
                undersized[-1].join(
                    sizes.filter(F.col("size") < min_group_size), retained_cols, "semi"
                )
            )
        )
    levels = materialize(
        union_all(undersized)
        .groupBy(*group_cols)
        .agg(F.count("*").cast("int").alias("hidden_answers"))
    )
    return lookup(
        respondents, levels, group_cols, salt_by="response_id", how="left"
    ).fillna(0, "hidden_answers")


def publish_release(
    fact: DataFrame, warehouse: Warehouse, min_group_size: int = 5
) -> None:
    """Validate the minimum group size, then write the release and the respondent count per suppression level."""
    respondents = materialize(
        get_paid_respondents(
            fact, "survey_year", *map(label, QUASI_IDENTIFIERS), *OPINION_COLUMNS
        )
    )
    respondents = with_suppression_level(respondents, min_group_size).withColumn(
        "withheld", F.col("hidden_answers") > len(QUASI_IDENTIFIERS)
    )
    mask_exprs = [
        f"if(hidden_answers > {index}, NULL, {name}) AS {name}"
        for index, name in enumerate(QUASI_IDENTIFIERS)
    ]
    band_expr = f"int(int(pay) DIV {PAY_BAND_WIDTH} * {PAY_BAND_WIDTH}) AS pay_band"
    release = respondents.filter("NOT withheld").selectExpr(
        "survey_year", *mask_exprs[::-1], "hidden_answers", band_expr, *OPINION_COLUMNS
    )
    # Sort by the published columns only, so that row order does not leak response ids.
    release = materialize(release.orderBy(*release.columns))
    if (
        not release.groupBy("survey_year", *QUASI_IDENTIFIERS)
        .count()
        .filter(F.col("count") < min_group_size)
        .isEmpty()
    ):
        raise RuntimeError(
            f"the release would show a group of fewer than {min_group_size} respondents"
        )
    level_counts = respondents.groupBy("hidden_answers", "withheld").agg(
        F.count("*").alias("respondents")
    )
    with warehouse.load() as load:
        load.write_all({RELEASE_TABLE: release, LEVEL_TABLE: level_counts}, "overwrite")


def public_microdata_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish pay bands and opinions without ids, suppressing quasi-identifiers to achieve k-anonymity (k = 5)."""
    warehouse = Warehouse(spark, output)
    publish_release(Tables(spark, data_dir).stored_respondents, warehouse)
    return warehouse.read(RELEASE_TABLE)
