"""Validity periods for effective-dated records, and an as-of join, which Spark does not provide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.joins import broadcast_if_small
from tallystar.runtime import materialize


def explode_effective_days(
    changes: DataFrame, key: str, changed_at: str, end_date: Column
) -> DataFrame:
    """Explode each change into one row per calendar ``day`` its validity period overlaps, up to ``end_date``.

    ``valid_until`` is the timestamp of the key's next change, or null for its latest one. No change may be
    later than ``end_date``.
    """
    valid_until = F.lead(changed_at).over(Window.partitionBy(key).orderBy(changed_at))
    days = F.sequence(
        F.col(changed_at).cast("date"),
        F.coalesce(F.col("valid_until").cast("date"), end_date),
    )
    return changes.withColumn("valid_until", valid_until).withColumn(
        "day", F.explode(days)
    )


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    as_of: str,
    changed_at: str,
    end_date: Column,
) -> DataFrame:
    """Left join each row to the latest change for its key at or before its ``as_of`` timestamp.

    Uses an equi-join on key and day, so each row is compared only with the changes in effect on that day.
    Rows after ``end_date`` are matched against ``end_date``.
    """
    periods = explode_effective_days(
        changes, key, changed_at, end_date
    ).withColumnRenamed(key, "_key")
    in_effect = F.expr(
        f"{key} = _key AND {changed_at} <= {as_of} AND (valid_until IS NULL OR {as_of} < valid_until)"
    )
    same_day = F.least(F.col(as_of).cast("date"), end_date) == F.col("day")
    joined = rows.join(
        broadcast_if_small(materialize(periods)), in_effect & same_day, "left"
    )
    return joined.drop("_key", "day", "valid_until")
