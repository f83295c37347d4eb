"""Parquet tables published atomically through commit marker files.

Every write goes to a new folder, ``<table>/write_id=<id>/``. A load commits by creating the next marker,
``_published/<number>.json``, which lists each table's current folders. Readers use the latest marker,
so an incomplete load is never visible and previously committed tables stay readable. Files are immutable,
and those written by earlier runs are never deleted. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.operators.frames import literal_frame
from tallystar.runtime import run_concurrently, new_scratch_path, tuned
from tallystar.sources.files import Folder, ScratchFolder

SAVE_MODES = ("append", "overwrite", "replace_partitions", "ignore", "error")

# Optional sequence number of a row within its load. Stored in the data files but excluded from the table schema.
ORDER_COLUMN = "_order"

_COMMIT_MARKER_FOLDER = "_published"
# Aggregate pushdown to Parquet footers requires the DataSource V2 reader, which is disabled by default.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}

_log = logging.getLogger(__name__)


class TableNotFoundError(LookupError):
    """Raised when a requested table has not been published."""


class TableExistsError(RuntimeError):
    """Raised when a write in ``error`` mode targets an existing table."""


class Warehouse:
    """The published tables under ``root``, which defaults to a new scratch path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.folder = Folder(spark, self.root)
        self._own_writes: list[ScratchFolder] = []

    def tables(self) -> list[str]:
        return sorted(self._marker()["tables"])

    def has_load(self, name: str) -> bool:
        """Return whether a load with this name has been committed. Jobs use this to make reruns idempotent."""
        return name in self._marker()["loads"]

    def load_count(self, prefix: str) -> int:
        """Return the number of committed loads whose names start with ``prefix``."""
        return sum(name.startswith(prefix) for name in self._marker()["loads"])

    def write_count(self, table: str) -> int:
        """Return the number of folders that a scan of the table must open."""
        return len(self._marker()["tables"].get(table, {}).get("folders", ()))

    def row_counts(self, tables: Iterable[str]) -> list[int]:
        """Return each table's row count, computed from Parquet footer metadata."""
        with tuned(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            return run_concurrently(
                self.spark, [self.read(table).count for table in tables]
            )

    def read(self, table: str, fallback_schema: str | None = None) -> DataFrame:
        """Read the table's current snapshot; later loads do not affect the returned DataFrame.

        If the table does not exist, return an empty DataFrame with ``fallback_schema``, or raise if none is given.
        """
        try:
            return self._scan(table)
        except TableNotFoundError:
            if fallback_schema is None:
                raise
            return literal_frame(self.spark, [], fallback_schema)

    def read_numbered(self, table: str) -> DataFrame:
        """Read the table with a leading ``row_no`` column that increases by load, then by ``ORDER_COLUMN``.

        Rows written without ``ORDER_COLUMN`` get an arbitrary order that is stable across reads.
        """
        load_number = "bigint(split_part(write_id, '-', 1))"
        fallback_order = (
            "shiftrightunsigned(xxhash64(_metadata.file_path, _metadata.row_index), 24)"
        )
        row_order = f"coalesce({ORDER_COLUMN}, {fallback_order})"
        return self._scan(
            table, f"shiftleft({load_number}, 40) + {row_order} AS row_no"
        )

    def _scan(self, table: str, *leading_exprs: str) -> DataFrame:
        metadata = self._marker()["tables"].get(table)
        if not metadata:
            raise TableNotFoundError(
                f"no table {table} has been published in {self.root}"
            )
        schema = StructType.fromJson(metadata["schema"])
        base_path = f"{self.root}/{table}"
        folders = (f"{base_path}/{folder}" for folder in metadata["folders"])
        read_schema = (
            StructType([*schema]).add(ORDER_COLUMN, "long").add("write_id", "string")
        )
        reader = self.spark.read.schema(read_schema).option("basePath", base_path)
        return reader.parquet(*folders).selectExpr(
            *leading_exprs, *(f"`{name}`" for name in schema.names)
        )

    @contextmanager
    def load(self, name: str | None = None) -> Iterator[LoadTransaction]:
        """Open a transaction that commits all writes when the ``with`` block exits, or none if it raises."""
        marker = self._marker()
        transaction = LoadTransaction(self, marker["tables"], marker["number"] + 1)
        yield transaction
        transaction._remove_spare_rows()
        marker["number"] += 1
        marker["loads"] += [name] if name else []
        self.folder.publish_text(
            f"{_COMMIT_MARKER_FOLDER}/{marker['number']:010}.json", json.dumps(marker)
        )
        _log.info("published load %s in %s", name or marker["number"], self.root)

    def write(
        self,
        table: str,
        df: DataFrame,
        mode: str = "append",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Commit a single write and return the full updated table."""
        with self.load() as transaction:
            transaction.write(table, df, mode, partition_by)
        return self.read(table)

    def remove_own_superseded(self, tables: Iterable[str]) -> list[str]:
        """Delete the superseded or uncommitted folders that this instance wrote to ``tables``.

        Returns the paths of unreferenced folders from earlier runs, which only their owner may delete.
        """
        published = self._marker()["tables"]
        skipped_paths = []
        own_writes = {write.name: write for write in self._own_writes}
        for table in tables:
            in_use = {
                folder.partition("/")[0] for folder in published[table]["folders"]
            }
            for name in (
                f"{table}/{name}"
                for name in self.folder.names(f"{table}/write_id=*")
                if name not in in_use
            ):
                if name in own_writes:
                    own_writes[name].remove()
                else:
                    skipped_paths.append(f"{self.root}/{name}")
        return skipped_paths

    def _new_write(self, table: str, load_number: int) -> str:
        write_folder = self.folder.new_child(f"{table}/write_id={load_number}-")
        self._own_writes.append(write_folder)
        return write_folder.name.rpartition("/")[2]

    def _marker(self) -> dict:
        latest_name = self.folder.last_name(f"{_COMMIT_MARKER_FOLDER}/*.json")
        if latest_name is None:
            return {"number": 0, "loads": [], "tables": {}}
        return json.loads(
            self.folder.read_text(f"{_COMMIT_MARKER_FOLDER}/{latest_name}")
        )


class LoadTransaction:
    """A group of writes that become visible to readers atomically."""

    def __init__(self, warehouse: Warehouse, tables: dict[str, dict], number: int):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._tables = tables
        self._number = number
        self._spare_values: dict[str, str] = {}
        self._spare_folders: dict[str, list[ScratchFolder]] = {}

    def write(
        self,
        table: str,
        df: DataFrame,
        mode: str = "append",
        partition_by: str | None = None,
    ) -> None:
        """Write ``df`` to a table, creating the table if it does not exist.

        For an existing table, ``append`` adds the rows, ``overwrite`` replaces all rows, ``replace_partitions``
        overwrites only the partitions present in ``df``, ``ignore`` does nothing and ``error`` raises.
        """
        if mode not in SAVE_MODES:
            raise ValueError(
                f"unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}"
            )
        if mode == "replace_partitions" and not partition_by:
            raise ValueError("replace_partitions needs a partition column")
        existing = None if mode == "overwrite" else self._tables.get(table)
        if existing and mode == "error":
            raise TableExistsError(
                f"table {table} already exists in {self._warehouse.root}"
            )
        if existing and mode == "ignore":
            return
        schema = StructType(
            [field for field in df.schema if field.name != ORDER_COLUMN]
        )
        if existing:
            _require_same_layout(table, existing, schema, partition_by)

        folder = self._warehouse._new_write(table, self._number)
        with tuned(df.sparkSession):
            df.write.parquet(
                f"{self._warehouse.root}/{table}/{folder}", partitionBy=partition_by
            )
        if table in self._spare_values:
            temp_partition = (
                f"{table}/{folder}/{partition_by}={self._spare_values[table]}"
            )
            self._warehouse.folder.make(temp_partition)
            self._spare_folders.setdefault(table, []).append(
                ScratchFolder(self._warehouse.folder, temp_partition)
            )
        retained_folders = existing["folders"] if existing else []
        if mode == "replace_partitions":
            retained_folders = self._other_partitions(table, retained_folders, folder)
        self._tables[table] = {
            "schema": (
                existing["schema"] if existing else schema.toNullable().jsonValue()
            ),
            "partition_by": partition_by,
            "folders": [*retained_folders, folder],
        }

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        mode: str = "append",
        partition_by: Mapping[str, str] | None = None,
    ) -> None:
        """Write several tables concurrently; ``partition_by`` maps each partitioned table to its partition column."""
        partition_cols = partition_by or {}
        writes = (
            partial(self.write, table, df, mode, partition_cols.get(table))
            for table, df in tables.items()
        )
        run_concurrently(self.spark, writes)

    def spare_partition(self, table: str) -> str:
        """Return a temporary partition value that lets a write to the table produce a side output.

        Rows with this value can be read with :meth:`spare_rows` during the load, and are deleted before commit.
        """
        return self._spare_values.setdefault(table, f"spare-{uuid.uuid4().hex}")

    def spare_rows(self, table: str) -> DataFrame:
        """Read the rows that this load has written to the table's :meth:`spare_partition`."""
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[table]["schema"])
        )
        return reader.parquet(
            *(
                f"{self._warehouse.root}/{folder.name}"
                for folder in self._spare_folders[table]
            )
        )

    def _remove_spare_rows(self) -> None:
        for folder in chain.from_iterable(self._spare_folders.values()):
            folder.remove()
            if folder.parent.exists(folder.name):
                raise OSError(f"cannot remove {folder.name} in {self._warehouse.root}")

    def _other_partitions(
        self, table: str, folders: list[str], new_folder: str
    ) -> list[str]:
        """Return the partition folders in ``folders`` whose partition value is not present in ``new_folder``."""
        list_names = self._warehouse.folder.names
        replaced_partitions = set(list_names(f"{table}/{new_folder}/*=*"))
        retained_folders = []
        for folder in folders:
            write_folder, _, partition = folder.partition("/")
            partitions = (
                [partition] if partition else list_names(f"{table}/{write_folder}/*=*")
            )
            retained_folders += [
                f"{write_folder}/{name}"
                for name in partitions
                if name not in replaced_partitions
            ]
        return retained_folders


def _require_same_layout(
    table: str, existing: dict, schema: StructType, partition_by: str | None
) -> None:
    existing_fields = {
        field.simpleString() for field in StructType.fromJson(existing["schema"])
    }
    mismatched_fields = existing_fields ^ {field.simpleString() for field in schema}
    if mismatched_fields:
        raise ValueError(
            f"the rows and table {table} differ in columns {', '.join(sorted(mismatched_fields))}"
        )
    if partition_by != existing["partition_by"]:
        raise ValueError(
            f"table {table} is partitioned by {existing['partition_by']}, not by {partition_by}"
        )
