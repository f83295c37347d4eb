"""Ingest CSV exports from the landing folder.

An export is normally a single file, keyed by its path relative to the landing folder. A multipart export
is stored as ``export=<SHA-256 of its key>/part=<number>/<file>``, with the header repeated in each part;
its key, which can be of any length, is stored in the ``_keys`` Parquet table. Both kinds are read in input
splits, so a very large export is distributed across many tasks.

Spark ignores files and folders whose names start with ``_`` or ``.``. Exports under such paths are copied
to a second landing folder in the multipart layout.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.operators.frames import literal_frame, union_all
from tallystar.operators.joins import broadcast_if_small
from tallystar.runtime import run_concurrently, materialize, new_scratch_path, tuned
from tallystar.sources.exports import (
    AUDIT_COLUMNS,
    EXPORT_PREFIX,
    EXPORT_SUFFIX,
    audit_headers,
    is_export,
    parse_lines,
)
from tallystar.sources.files import Folder, staged
from tallystar.sources.warehouse import ORDER_COLUMN

LINES_PER_PART = 100_000
# Process a file backlog in micro-batches of about this size, so that a failure loses at most one batch of work.
BYTES_PER_BATCH = 1 << 36
# Allow a higher broadcast threshold for file layouts, since the alternative is to shuffle every line.
_LAYOUT_ALLOWANCE = 8

_KEYS = "_keys"
_SPLIT_KEY = ["object_key", "file", "split"]
_LINE_COLUMNS = ("file", "split", "row", "line_text", "reason")
_PART_PATTERN = r"\Aexport=([0-9a-f]{64})/part="
_HIDDEN_PATH_PATTERN = re.compile(
    r"(\A|/)(\.|_(?!(common_)?metadata[^/]*/)[^/=]*(/|\Z))|\._COPYING_/"
)

# By default, a file stream ignores files over a week older than the newest one, which could skip restored copies.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_landing_lines(
    spark: SparkSession, path: str, prefix: str = EXPORT_PREFIX
) -> DataFrame:
    """Read raw export lines from ``path``, which is either a landing folder or a single export file."""
    folder = Folder(spark, path)
    with tuned(spark):
        text_df = spark.read.option("recursiveFileLookup", True).text(path)
    if folder.is_file():
        return _with_file_and_split(text_df, folder.uri.rpartition("/")[0], prefix="")
    return _with_file_and_split(text_df, folder.uri, prefix)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    prefix: str = EXPORT_PREFIX,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream raw export lines, reading each file once and in full, in micro-batches of about ``batch_bytes``.

    An export's parts must arrive and be processed together, so a folder with multipart exports is read in one batch.
    """
    folder = Folder(spark, path)
    batch_options = {} if folder.exists(_KEYS) else {"maxBytesPerTrigger": batch_bytes}
    return _with_file_and_split(
        spark.readStream.options(**_FILE_SOURCE_OPTIONS, **batch_options).text(path),
        folder.uri,
        prefix,
    )


def read_inbox_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream responses from incoming Parquet files. If ``schema`` is omitted, infer it from the existing files."""
    schema = (
        schema or spark.read.option("recursiveFileLookup", True).parquet(path).schema
    )
    return (
        spark.readStream.schema(schema)
        .options(**_FILE_SOURCE_OPTIONS, maxBytesPerTrigger=batch_bytes)
        .parquet(path)
    )


def _with_file_and_split(text_df: DataFrame, root_uri: str, prefix: str) -> DataFrame:
    """Add each line's relative ``file`` path and ``split`` offset. Non-export files are pruned before the scan."""
    return text_df.select(
        F.substr("_metadata.file_path", F.lit(len(root_uri.rstrip("/")) + 2)).alias(
            "file"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    ).filter(
        F.col("file").rlike(_PART_PATTERN) | is_export(_percent_decode("file"), prefix)
    )


def _percent_decode(path_col: str) -> Column:
    """Decode a percent-encoded path, preserving plus signs that form decoding would turn into spaces."""
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))


def _with_object_keys(files_df: DataFrame, landing_paths: Iterable[str]) -> DataFrame:
    """Add the ``object_key`` of the export that each ``file`` belongs to."""
    spark = files_df.sparkSession
    key_paths = [
        f"{path}/{_KEYS}" for path in landing_paths if Folder(spark, path).exists(_KEYS)
    ]
    if not key_paths:
        return files_df.withColumn("object_key", _percent_decode("file"))
    keys_df = (
        spark.read.schema("object_key string")
        .parquet(*(f"{path}/*.parquet" for path in key_paths))
        .distinct()
    )
    joined_df = files_df.join(
        keys_df,
        F.regexp_extract("file", _PART_PATTERN, 1) == F.sha2("object_key", 256),
        "left",
    )
    return joined_df.withColumn(
        "object_key", F.coalesce("object_key", _percent_decode("file"))
    )


def copy_hidden_exports(
    spark: SparkSession, path: str, prefix: str, target_path: str
) -> bool:
    """Idempotently copy exports that Spark treats as hidden to ``target_path``. Return whether it contains any."""
    source = Folder(spark, path)
    target = Folder(spark, target_path)

    def may_contain_exports(folder: str) -> bool:
        return (
            folder.startswith(prefix) or prefix.startswith(folder)
        ) and not re.match(_PART_PATTERN, f"{folder}part=")

    if source.is_file():
        files = [(path.rpartition("/")[2], ".")]
    else:
        files = (
            (key, f"./{key}")
            for key in source.walk(may_contain_exports)
            if key.startswith(prefix)
        )
    hidden_files = (
        (key, name)
        for key, name in files
        if key.endswith(EXPORT_SUFFIX) and _HIDDEN_PATH_PATTERN.search(key)
    )
    parts = (
        (key, name, f"export={sha256(key.encode()).hexdigest()}/part=0/lines.csv")
        for key, name in hidden_files
    )
    pending_copies = [
        (key, name, part) for key, name, part in parts if not target.exists(part)
    ]
    if pending_copies:
        keys_df = literal_frame(
            spark, ([key] for key, _, _ in pending_copies), "object_key string"
        )
        keys_df.write.mode("append").parquet(f"{target_path}/{_KEYS}")
    for _, name, part in pending_copies:
        target.publish_copy(part, source, name)
    return target.exists(_KEYS)


def _compute_split_offsets(parsed_df: DataFrame) -> DataFrame:
    """Compute each split's ``data_lines``, ``last_row``, ``last_line_no`` and ``shift`` from row ID to load order."""
    aggregates = F.expr("count(*) - int(split = 0) AS data_lines"), F.max("row").alias(
        "last_row"
    )
    load_window = Window.orderBy(*_SPLIT_KEY)
    export_window = Window.partitionBy("object_key").orderBy("file", "split")
    return (
        parsed_df.groupBy(*_SPLIT_KEY)
        .agg(*aggregates)
        .withColumn("shift", F.sum("data_lines").over(load_window) - F.col("last_row"))
        .withColumn("last_line_no", 1 + F.sum("data_lines").over(export_window))
    )


@dataclass(frozen=True)
class LandedExports:
    """Parsed exports, exposed as valid records, rejected lines and a file audit."""

    _files: DataFrame
    _parsed: DataFrame
    _staged_splits: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, prefix: str = EXPORT_PREFIX
    ) -> LandedExports:
        """Read all exports in a landing folder, including hidden ones, or the single export file at ``path``."""
        copies_path = new_scratch_path(spark, "hidden-exports")
        landing_paths = (
            [path, copies_path]
            if copy_hidden_exports(spark, path, prefix, copies_path)
            else [path]
        )
        if Folder(spark, path).is_file():
            return cls.parse(
                read_landing_lines(spark, landing_paths[-1]), landing_paths[1:]
            )
        return cls.parse(
            union_all(
                read_landing_lines(spark, root, prefix) for root in landing_paths
            ),
            landing_paths,
            prefix,
        )

    @classmethod
    def parse(
        cls, lines_df: DataFrame, landing_paths: Iterable[str] = (), prefix: str = ""
    ) -> LandedExports:
        """Validate headers eagerly. The lines, read from ``landing_paths``, are parsed lazily on each action."""
        lines_df = lines_df.withColumn("row", F.monotonically_increasing_id())
        headers_df = (
            lines_df.filter("split = 0")
            .groupBy("file")
            .agg(F.expr("min_by(line_text, row) AS header"))
        )
        files_df = materialize(
            audit_headers(_with_object_keys(headers_df, landing_paths), prefix).filter(
                "status <> 'ignored'"
            )
        )
        valid_files_df = files_df.filter("status = 'ok'").select(
            "file", "object_key", "width", "positions"
        )
        layouts_df = broadcast_if_small(valid_files_df, _LAYOUT_ALLOWANCE)
        parsed_df = parse_lines(
            lines_df.join(layouts_df, "file"), "object_key", "file", "split", "row"
        )
        return cls(
            files_df,
            parsed_df.withColumn(
                "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
            ),
        )

    @contextmanager
    def staged(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> Iterator[LandedExports]:
        """Materialize the parsed lines and split offsets once, for a ``with`` block that builds several tables.

        ``transform`` runs before staging and may modify answers or add columns. It must preserve every row.
        """
        with staged(
            transform(self._parsed) if transform else self._parsed
        ) as parsed_df:
            yield replace(
                self,
                _parsed=parsed_df,
                _staged_splits=materialize(_compute_split_offsets(parsed_df)),
            )

    def audit(self) -> DataFrame:
        """Return the validation results for every export that has a header."""
        return self._files.select(*AUDIT_COLUMNS).distinct()

    def records(self) -> DataFrame:
        """Return the well-formed records from valid exports, with their ``object_key``."""
        return self._parsed.filter("reason IS NULL").drop(*_LINE_COLUMNS)

    def ordered_records(self) -> DataFrame:
        """Return :meth:`records` with ``ORDER_COLUMN``, a sequence number ordered by object key, then line."""
        offsets_df = self._splits.select(*_SPLIT_KEY, "shift")
        joined_df = self._parsed.filter("reason IS NULL").join(
            broadcast_if_small(offsets_df, _LAYOUT_ALLOWANCE), _SPLIT_KEY
        )
        return joined_df.withColumn(ORDER_COLUMN, F.expr("row + shift")).drop(
            "shift", *_LINE_COLUMNS
        )

    def bad_lines(self) -> DataFrame:
        """Return the rejected lines from valid exports, each with its ``line_no`` and ``reason``."""
        return (
            self._parsed.filter("reason IS NOT NULL")
            .join(self._splits, _SPLIT_KEY)
            .filter("last_row - row < data_lines")
            .selectExpr(
                "object_key",
                "last_line_no - (last_row - row) AS line_no",
                "reason",
                "line_text",
            )
        )

    def refusing(self, key_predicate: Column, status: str) -> LandedExports:
        """Exclude valid exports whose ``object_key`` matches the predicate, marking them ``status`` in the audit."""
        updated_status = F.when(
            key_predicate & (F.col("status") == "ok"), status
        ).otherwise(F.col("status"))
        return LandedExports(
            self._files.withColumn("status", updated_status),
            self._parsed.filter(~key_predicate),
        )

    @property
    def _splits(self) -> DataFrame:
        return (
            _compute_split_offsets(self._parsed)
            if self._staged_splits is None
            else self._staged_splits
        )


def extract_archived_headers(archive_df: DataFrame) -> DataFrame:
    """Return each export's header and data line count from a line archive ``(object_key, line_no, line_text)``.

    Strips any leading byte order mark (BOM), as Spark does when reading a file.
    """
    return archive_df.groupBy("object_key").agg(
        F.regexp_replace(F.min_by("line_text", "line_no"), r"\A\uFEFF", "").alias(
            "header"
        ),
        F.min("line_no").alias("header_line_no"),
        (F.count("*") - 1).alias("data_lines"),
    )


def restore_exports(
    archive_df: DataFrame, landing_path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append archived exports to a landing folder as CSV files, splitting large exports into multiple parts."""
    lines_df = archive_df.withColumn(
        "part", F.expr(f"lpad(greatest(line_no, 0) DIV {lines_per_part}, 10, '0')")
    )
    first_lines_df = lines_df.groupBy("object_key", "part").agg(
        F.expr("min(struct(line_no, line_text)) AS opening")
    )
    repeated_headers_df = (
        first_lines_df.withColumn(
            "header", F.min("opening").over(Window.partitionBy("object_key"))
        )
        .filter("header <> opening")
        .select("object_key", "part", "header.*")
    )
    parts_df = (
        lines_df.unionByName(repeated_headers_df)
        .withColumn("export", F.sha2("object_key", 256))
        .repartition("export", "part")
        .sortWithinPartitions("export", "part", "line_no")
        .select("export", "part", "line_text")
    )
    writes = [
        partial(
            parts_df.write.mode("append").partitionBy("export", "part").text,
            landing_path,
        ),
        partial(
            archive_df.select("object_key").distinct().write.mode("append").parquet,
            f"{landing_path}/{_KEYS}",
        ),
    ]
    run_concurrently(archive_df.sparkSession, writes)
