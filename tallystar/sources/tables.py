"""Readers for the jobs' input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.frames import require_columns
from tallystar.questionnaire import BRIDGES, DIMENSIONS, FACT_TABLE, LINK_COLUMNS
from tallystar.sources.warehouse import Warehouse

RATE_COLUMNS = ("code", "rate")
OPTION_COLUMNS = ("dimension", "option_id", "option_name")


class Tables:
    """Lazily loaded input tables in one folder, each a Parquet file or folder named ``<table>.parquet``.

    If the folder is a warehouse, the stored respondents, bridges and options come from its published star schema.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    @cached_property
    def responses(self) -> DataFrame:
        """Raw records from all deliveries, parsed into string columns but not cleaned."""
        return self._read("survey_responses", "response_id", "delivery_id", "line_no")

    @cached_property
    def export_lines(self) -> DataFrame:
        """An archive of CSV exports with one row per line."""
        return self._read("export_lines", "object_key", "line_no", "line_text")

    @cached_property
    def options(self) -> DataFrame:
        """The answer options of all dimensions in a single table."""
        if DIMENSIONS in self._published:
            return self._warehouse.read(DIMENSIONS).selectExpr(
                "dimension", "id AS option_id", "name AS option_name"
            )
        return self._read("answer_options", *OPTION_COLUMNS)

    @cached_property
    def renames(self) -> DataFrame:
        """Old-to-new name mappings for options renamed between survey waves."""
        return self._read("option_renames", "dimension", "old_name", "new_name")

    @cached_property
    def option_merges(self) -> DataFrame:
        """Mappings from deprecated option IDs to their replacements."""
        return self._read(
            "option_merges", "dimension", "old_option_id", "new_option_id"
        )

    @cached_property
    def erasure_requests(self) -> DataFrame:
        """Respondents' data erasure requests, by response ID."""
        return self._read("erasure_requests", "response_id", "requested_at")

    @cached_property
    def rates(self) -> DataFrame:
        """The current exchange rates in units per US dollar, one row per currency code."""
        return self._read("fx_rates", *RATE_COLUMNS)

    @cached_property
    def rate_snapshots(self) -> DataFrame:
        """Raw JSON responses from the exchange rate API."""
        return self._read("fx_snapshots", "fetched_at", "payload")

    @cached_property
    def stored_respondents(self) -> DataFrame:
        """The fact table as written by append-only loads. ``survey_year`` defaults to 0 if the column is missing."""
        if FACT_TABLE not in self._published:
            return self._read(
                "stored_respondents", "row_no", "response_id", "survey_year"
            )
        fact_df = self._warehouse.read(FACT_TABLE)
        if "row_no" not in fact_df.columns:
            fact_df = self._warehouse.read_numbered(FACT_TABLE)
        return (
            fact_df
            if "survey_year" in fact_df.columns
            else fact_df.selectExpr("*", "0 AS survey_year")
        )

    @cached_property
    def stored_bridges(self) -> DataFrame:
        """The union of all bridge tables, as written by append-only loads."""
        if BRIDGES in self._published:
            return self._warehouse.read(BRIDGES).select(*LINK_COLUMNS)
        return self._read("stored_bridges", *LINK_COLUMNS)

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._folder)

    @cached_property
    def _published(self) -> list[str]:
        return self._warehouse.tables()

    def _read(self, table: str, *required_cols: str) -> DataFrame:
        return require_columns(
            self._spark.read.parquet(f"{self._folder}/{table}.parquet"),
            required_cols,
            table,
        )
