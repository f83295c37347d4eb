"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from tallystar.runtime import get_shuffle_partitions

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 * 1024 * 1024
# Bloom filter size in 64-bit words. Gives a 1% false positive rate at ten million keys.
FILTER_WORDS = 2**21

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)


def fits_broadcast(table: DataFrame, allowance: int = 1) -> bool:
    """Return whether ``table`` is within ``allowance`` times the broadcast row and byte limits.

    This triggers a Spark job, so pass a stored or materialized table.
    """
    row_bytes_sql = " + ".join(map(_cell_bytes_sql, table.schema))
    num_rows, size_bytes = table.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
    ).first()
    return (
        num_rows <= allowance * BROADCAST_ROWS
        and size_bytes <= allowance * BROADCAST_BYTES
    )


def _cell_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, _FIXED_WIDTH_TYPES):
        return "8L"
    return f"8L + coalesce(octet_length(string(`{field.name}`)), 0)"


def broadcast_if_small(table: DataFrame, allowance: int = 1) -> DataFrame:
    """Add a broadcast hint if the measured size of ``table`` is within ``allowance`` times the default limits.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(table) if fits_broadcast(table, allowance) else table


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join two large DataFrames, salting on ``salt_by`` to spread each key's rows across partitions.

    Rows of ``table`` are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized lookup table, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, salt_by, how)


def build_range_predicate(keys: DataFrame, column: str, num_ranges: int = 16) -> Column:
    """Build a range predicate covering all the stored integer ``keys``, for Parquet row group pruning."""
    partitions = keys.repartitionByRange(num_ranges, column).groupBy(
        F.spark_partition_id()
    )
    bounds = partitions.agg(F.min(column), F.max(column)).collect()
    return F.expr(
        " OR ".join(
            f"{column} >= {low} AND {column} <= {high}" for _, low, high in bounds
        )
        or "false"
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter out most rows that cannot match a later join on the columns of ``keys``, before they are shuffled.

    The keys are broadcast as a Bloom filter of at most ``FILTER_WORDS`` rows, regardless of key count.
    There are no false negatives, and rows sharing a key are always kept or dropped together.
    """
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    index = F.expr(f"pmod(shiftright({hash_sql}, 18), {FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    # Hashes depend on the data type, so cast the keys to the column types of ``rows``.
    cast_keys = keys.select(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in keys.columns)
    )
    bloom = cast_keys.groupBy(index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return rows.join(
        F.broadcast(bloom),
        (F.col("_word") == index) & (F.col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )
