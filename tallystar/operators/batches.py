"""Helpers for running NumPy in Spark tasks, for matrix operations that are hard to express in SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

import tallystar

# Pickle helpers by value with the task functions, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tallystar)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of integer arrays into ``(row_indices, values)``."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def multi_hot_encode(
    slot_lists: pa.Array | pa.ChunkedArray, slots: np.ndarray
) -> np.ndarray:
    """Encode each slot list as a 0/1 row with one column per entry in ``slots``. Other slots are ignored."""
    rows, values = flatten_lists(slot_lists)
    columns = (
        pc.index_in(values, pa.array(slots.astype(values.dtype)))
        .fill_null(len(slots))
        .to_numpy()
    )
    matrix = np.zeros((len(slot_lists), len(slots) + 1), np.uint8)
    matrix[rows, columns] = 1
    return matrix[:, :-1]


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch, returning the ``keep`` columns followed by its ``schema`` columns."""
    kernel_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    spark_schema = StructType([*(df.schema[name] for name in keep), *kernel_schema])
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch(
                    [*(batch[name] for name in keep), *kernel(batch)],
                    schema=arrow_schema,
                )

    return df.mapInArrow(map_partition, spark_schema)


def with_sparse_vectors(
    df: DataFrame, input_col: str, width: int, output_col: str
) -> DataFrame:
    """Add a column of sparse 0/1 MLlib vectors built from the ascending slot arrays in ``input_col``."""
    size = max(width, 1)
    fields = list(to_arrow_type(VectorUDT()))

    def build_vectors(batch: pa.RecordBatch) -> list[pa.Array]:
        rows, slots = flatten_lists(batch[input_col])
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        arrays = {
            "type": pa.repeat(0, batch.num_rows),
            "size": pa.repeat(size, batch.num_rows),
            "indices": pa.ListArray.from_arrays(offsets, slots),
            "values": pa.ListArray.from_arrays(offsets, np.ones(len(slots))),
        }
        return [
            pa.StructArray.from_arrays(
                [arrays[field.name].cast(field.type) for field in fields], fields=fields
            )
        ]

    schema = StructType().add(
        output_col, VectorUDT(), metadata={"ml_attr": {"num_attrs": size}}
    )
    return map_batches(df, build_vectors, schema, keep=df.columns)


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], ArrayLike]
) -> DataFrame:
    """Sum the same-shaped arrays that ``partition_fn`` returns for each partition into ``(cell, total)`` rows.

    ``cell`` is an index into the flattened array; cells that are zero in every partition are omitted. Shuffle size
    depends on the array size, not the row count.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.ravel(
            partition_fn(batch for batch in batches if batch.num_rows)
        ).astype(np.float64)
        cells = np.flatnonzero(partial_sums)
        yield pa.record_batch({"cell": cells, "part": partial_sums[cells]})

    return (
        df.mapInArrow(aggregate_partition, "cell bigint, part double")
        .groupBy("cell")
        .agg(F.sum("part").alias("total"))
    )


def collect_cells(cells: DataFrame, shape: Sequence[int]) -> np.ndarray:
    """Collect summed cells into a dense array of the given shape, which bounds the data sent to the driver."""
    table = cells.toArrow()
    total = np.zeros(shape)
    total.flat[table["cell"].to_numpy()] = table["total"].to_numpy()
    return total


def sum_arrays(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], ArrayLike], shape: Sequence[int]
) -> np.ndarray:
    """Apply ``kernel`` to each batch and sum the resulting arrays, which must have the given shape."""
    cells = sum_over_partitions(
        df,
        lambda batches: sum(np.asarray(kernel(batch), np.float64) for batch in batches),
    )
    return collect_cells(cells, shape)
