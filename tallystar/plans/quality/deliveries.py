"""Pre-load profiling, reconciliation and drift detection for delivered files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import is_answered, label
from tallystar.operators.frames import repartition_small_scan, stack_columns
from tallystar.questionnaire import (
    MISSING,
    REQUIRED_ANSWERS,
    UNUSED_ANSWERS,
    VERSION_ORDER,
)
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.star.cleaning import is_late
from tallystar.star.stored import with_is_stored

DRIFT_COLUMNS = ("country", "dev_type", "employment", "industry", "remote_work")


def profile_columns(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute missing counts by type, distinct count, maximum length and mode per survey year and column.

    All columns are profiled in a single pass, and every metric is derived from the same value counts.
    """
    metric_exprs = (
        "sum(count) AS row_count",
        "sum(if(value IS NULL, count, 0)) AS null_cells",
        "sum(if(value = '', count, 0)) AS empty_cells",
        f"sum(if(value = '{MISSING}', count, 0)) AS na_cells",
        "count_if(given) AS distinct_values",
        "max(length(value)) FILTER (WHERE given) AS max_length",
        "min_by(value, (-count, value)) FILTER (WHERE given) AS top_value",
        "max(if(given, count, 0)) AS top_count",
    )
    return (
        stack_columns(responses, ["survey_year"], columns, "column_name", "value")
        .groupBy("survey_year", "column_name", "value")
        .count()
        .withColumn("given", is_answered("value"))
        .groupBy("survey_year", "column_name")
        .agg(*map(F.expr, metric_exprs))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every delivered answer column by survey year."""
    responses = Tables(spark, data_dir).responses
    unused_columns = [
        column for column in UNUSED_ANSWERS if column in responses.columns
    ]
    return profile_columns(
        repartition_small_scan(responses), [*REQUIRED_ANSWERS, *unused_columns]
    )


def reconcile_deliveries(responses: DataFrame, fact: DataFrame) -> DataFrame:
    """Count duplicate rows, later versions, revisions of stored responses and new responses per delivery."""
    row_counts = (
        responses.groupBy(*VERSION_ORDER)
        .agg(F.count("*").alias("copies"), F.bool_or(is_late()).alias("late"))
        .groupBy("delivery_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("lines"),
            F.count_if("late").alias("late_rows"),
        )
    )
    # Every response is first seen in exactly one row; all its other distinct rows are later versions.
    first_seen_counts = (
        responses.groupBy("response_id")
        .agg(F.min("delivery_id").alias("delivery_id"))
        .transform(with_is_stored, fact)
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("first_seen"), F.count_if("is_stored").alias("revisions")
        )
    )
    return row_counts.join(first_seen_counts, "delivery_id", "left").selectExpr(
        "delivery_id",
        "row_count",
        "row_count - lines AS repeated_rows",
        "lines - coalesce(first_seen, 0) AS later_versions",
        "coalesce(revisions, 0) AS revisions",
        "coalesce(first_seen - revisions, 0) AS new_responses",
        "late_rows",
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of each delivery and count late-arriving rows."""
    tables = Tables(spark, data_dir)
    return reconcile_deliveries(tables.responses, tables.stored_respondents)


def measure_drift(
    responses: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute each delivery's missing rate and total variation distance from all other deliveries, per column.

    The distance is the sum of the positive differences in value share between the delivery and the rest.
    Values absent from the delivery contribute zero, so no cross join of deliveries and values is needed.
    """
    deduplicated = responses.select(*VERSION_ORDER, *map(label, columns)).distinct()
    value_counts = materialize(
        stack_columns(deduplicated, ["delivery_id"], columns, "column_name", "value")
        .groupBy("delivery_id", "column_name", "value")
        .agg(F.count("*").alias("here"))
    )

    def sum_counts(output_column: str, *keys: str) -> DataFrame:
        return value_counts.groupBy(*keys).agg(F.sum("here").alias(output_column))

    share_diff_expr = (
        "here / row_count - try_divide(everywhere - here, all_rows - row_count)"
    )
    return (
        value_counts.join(
            sum_counts("everywhere", "column_name", "value"), ["column_name", "value"]
        )
        .join(F.broadcast(sum_counts("all_rows", "column_name")), "column_name")
        .join(
            sum_counts("row_count", "delivery_id", "column_name"),
            ["delivery_id", "column_name"],
        )
        .withColumn("excess", F.expr(share_diff_expr))
        .groupBy("delivery_id", "column_name", "row_count")
        .agg(
            F.expr(
                f"sum(if(value = '{MISSING}', here, 0)) / row_count AS missing_share"
            ),
            F.expr("sum(if(excess < 0, 0, excess)) AS distance"),
        )
        .withColumn("distance", F.expr("if(distance > 1, 1, distance)"))
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect broken or unusual exports by comparing their answer distributions with all other deliveries."""
    return measure_drift(Tables(spark, data_dir).responses)
