"""File operations missing from the DataFrame API, for any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallystar.runtime import new_scratch_path, tuned


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are paths relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._make_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(self._make_path(path))

    @property
    def uri(self) -> str:
        """The percent-encoded URI, in the format Spark reports in ``_metadata.file_path``."""
        return self._make_path(self._root.toString()).toUri().toString()

    def is_file(self) -> bool:
        """Return whether the path points to a single file rather than a folder."""
        return self._files.getFileStatus(self._root).isFile()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def make(self, name: str = ".") -> None:
        self._files.mkdirs(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the paths that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def walk(
        self, should_descend: Callable[[str], bool], prefix: str = ""
    ) -> Iterator[str]:
        """Recursively list files, including hidden ones, in the folders that ``should_descend`` accepts."""
        for status in self._files.listStatus(self._child(f"./{prefix}")):
            name = prefix + status.getPath().getName()
            if not status.isDirectory():
                yield name
            elif should_descend(f"{name}/"):
                yield from self.walk(should_descend, f"{name}/")

    def publish_copy(self, name: str, source: Folder, source_name: str = ".") -> None:
        """Copy a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_{uuid.uuid4().hex}.draft"
        with closing(source._files.open(source._child(source_name))) as input_stream:
            with closing(
                self._files.create(self._child(temp_name), False)
            ) as output_stream:
                input_stream.transferTo(output_stream)
        self._files.mkdirs(self._child(name).getParent())
        self.move(temp_name, name)

    def new_child(self, prefix: str) -> ScratchFolder:
        """Return a handle to a uniquely named scratch folder whose name starts with ``prefix``."""
        return ScratchFolder(self, f"{prefix}{uuid.uuid4().hex}")

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._files.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if the target already exists."""
        if self.exists(target) or not self._files.rename(
            self._child(source), self._child(target)
        ):
            raise FileExistsError(f"cannot move {source} to {target} in {self.uri}")

    def _child(self, name: str) -> JavaObject:
        return self._make_path(self._root, name)


@dataclass(frozen=True)
class ScratchFolder:
    """A folder owned by the current run, which can therefore safely delete it."""

    parent: Folder
    name: str

    def remove(self) -> None:
        self.parent._files.delete(self.parent._child(self.name), True)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a uniquely named folder on shared storage, and delete it if the ``with`` block succeeds.

    The folder is kept on failure because a restarted stream may need to replay its files.
    """
    path = new_scratch_path(spark, purpose)
    folder = Folder(spark, path)
    folder.make()
    yield path
    folder._files.delete(folder._root, True)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` as a temporary Parquet table for the duration of the ``with`` block.

    Unlike a checkpoint, this supports column pruning and row group skipping on each read.
    """
    with staging(frame.sparkSession) as stage:
        yield stage(frame)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes any number of DataFrames as temporary Parquet tables.

    Useful for iterative algorithms that join their own results. A checkpoint would inherit its plan's size
    estimate, and these estimates multiply with each iteration until query planning stalls.
    """
    with scratch_folder(spark, "staged") as folder:

        def stage(frame: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            with tuned(spark):
                frame.write.parquet(path)
            return spark.read.schema(frame.schema).parquet(path)

        yield stage
