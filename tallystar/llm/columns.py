"""Helpers for reading and adding columns on DataFrames with arbitrary column names."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallystar
from tallystar.llm.arrays import SLICE_BYTES, cell_sizes, slice_by_size

# Pickle helpers by value with the task functions, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tallystar)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 19


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless a limit is already configured.

    The JVM and Python both retain several times the memory of their largest batch, which is 64 MB by default for
    documents. The setting does not affect results. It is not restored, because Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_of(name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def word_count(name: str) -> Column:
    return F.regexp_count(text_of(name), F.lit(WORD_PATTERN)).cast("bigint")


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker."""
    return F.xxhash64(*(named(name).cast("string") for name in df.columns))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def apply_arrow_kernel(
    kernel: Callable[..., Sequence],
    schema: str,
    *columns: Column,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to ``columns`` as an Arrow UDF and return its outputs as a struct column.

    Batches are sliced by the size of the first column to bound the kernel's working memory.
    """
    limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def run(*arrays: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(
                list(kernel(*(array[rows] for array in arrays))), schema=arrow_schema
            ).to_struct_array()
            for rows in slice_by_size(cell_sizes(arrays[0]), slice_size)
        ]
        return (
            pa.concat_arrays(chunks)
            if chunks
            else pa.array([], pa.struct(arrow_schema))
        )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate the kernel twice.
    return F.arrow_udf(run, return_type).asNondeterministic()(*columns)
