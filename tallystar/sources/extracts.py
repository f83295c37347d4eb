"""Read and write CSV extracts for dashboard tools, in a format that round-trips arbitrary text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.runtime import tuned

# Use RFC 4180 quoting instead of Spark's backslash escapes, and preserve whitespace.
_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable on read, so keep them small.
ROWS_PER_FILE = 250_000


def write_extract(df: DataFrame, path: str, partition_by: str) -> None:
    """Write CSV files with headers to a new ``path``, partitioned by ``partition_by``."""
    writer = df.write.options(
        **_FORMAT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).partitionBy(partition_by)
    with tuned(df.sparkSession):
        writer.csv(path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract with an explicit schema. Empty strings become null; a header mismatch raises an error."""
    reader = spark.read.schema(schema).options(
        **_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).selectExpr(*schema.names)
