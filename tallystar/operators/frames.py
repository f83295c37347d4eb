"""Small helpers for validating, building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.runtime import get_core_count, materialize


class TooManyRowsError(ValueError):
    """Raised when a table that must fit in a single process exceeds its row limit."""


def require_columns(
    frame: DataFrame, columns: Iterable[str], description: str
) -> DataFrame:
    """Return ``frame`` unchanged, or raise ``ValueError`` listing all missing columns."""
    existing = set(frame.columns)
    missing = [column for column in columns if column not in existing]
    if missing:
        raise ValueError(
            f"required columns are absent from {description}: {', '.join(missing)}"
        )
    return frame


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``TooManyRowsError`` if there are more than ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"more than {max_rows} {description}")
    return rows


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame as a local relation, so its size is known and reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(frames: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill_missing`` is set, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), frames)


def stack_columns(
    frame: DataFrame, keep: Sequence[str], columns: Sequence[str], name: str, value: str
) -> DataFrame:
    """Unpivot ``columns`` to long format. Unlike ``unpivot``, this compiles to a loop for any number of columns."""
    pairs = ", ".join(f"'{column}', `{column}`" for column in columns)
    return frame.selectExpr(
        *keep, f"stack({len(columns)}, {pairs}) AS ({name}, {value})"
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition an underpartitioned scan across all cores. Large scans are returned unchanged."""
    return (
        scan.repartition(get_core_count(scan.sparkSession))
        if _is_underpartitioned(scan)
        else scan
    )


def repartition_and_materialize(frame: DataFrame, key: str) -> DataFrame:
    """Materialize the input of an expensive iterative job with enough partitions to use every core.

    Partitioning and sorting use only the unique ``key``, so other columns cannot affect the row order that
    seeded training depends on.
    """
    materialized = materialize(frame)
    if _is_underpartitioned(materialized):
        return materialize(
            materialized.repartition(
                get_core_count(frame.sparkSession), key
            ).sortWithinPartitions(key)
        )
    return materialized


def _is_underpartitioned(frame: DataFrame) -> bool:
    num_cores = get_core_count(frame.sparkSession)
    num_partitions = frame.select().rdd.getNumPartitions()
    if num_cores < 2 * num_partitions <= 2 * num_cores:
        # Spark reads a small file as one split per core, but only splits where a row group starts are non-empty.
        num_partitions = len(
            frame.select(F.spark_partition_id()).distinct().take(num_cores)
        )
    return 2 * num_partitions <= num_cores
