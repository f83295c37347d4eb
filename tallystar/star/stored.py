"""Analysis-ready views of the stored star schema, with one row per respondent and only valid links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.versions import get_latest_records
from tallystar.questionnaire import MAX_PAY_USD
from tallystar.sources.tables import Tables
from tallystar.star.catalog import Catalog


def current_rows(fact: DataFrame) -> DataFrame:
    """Return the latest fact row for each respondent, since rerunning a load stores duplicates."""
    return get_latest_records(fact, "response_id", ["row_no"])


def get_current_respondents(fact: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``response_id`` and ``columns`` from each respondent's latest row."""
    return current_rows(fact).select("response_id", *columns)


def get_paid_respondents(fact: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the current respondents whose ``pay`` in USD is positive and does not exceed ``MAX_PAY_USD``."""
    respondents = get_current_respondents(
        fact, *columns, F.col("comp_total_usd").alias("pay")
    )
    return respondents.filter(f"pay > 0 AND pay <= {MAX_PAY_USD}")


def get_respondent_ids(fact: DataFrame) -> DataFrame:
    """Return the distinct ``response_id`` values in the fact table."""
    return fact.select("response_id").distinct()


def with_is_stored(responses: DataFrame, fact: DataFrame) -> DataFrame:
    """Add a non-null ``is_stored`` flag for whether the response is in the fact table. Expects one row per response."""
    stored_ids = get_respondent_ids(fact).withColumn("is_stored", F.lit(True))
    return responses.join(stored_ids, "response_id", "left").fillna(False, "is_stored")


@dataclass(frozen=True)
class StarSchema:
    """The fact table (with ``row_no`` and ``survey_year``), the unioned bridge tables and the unioned dimensions."""

    fact: DataFrame
    links: DataFrame
    options: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        tables = Tables(spark, data_dir)
        return cls(tables.stored_respondents, tables.stored_bridges, tables.options)

    def with_choices(
        self,
        catalog: Catalog,
        respondents: DataFrame | None = None,
        keep_all: bool = False,
    ) -> DataFrame:
        """Join ``choices`` for the catalog's bridges onto ``respondents``, which defaults to the distinct fact ids.

        Expects one row per respondent. Respondents with no choices are dropped unless ``keep_all`` is set.
        Both sides are already partitioned by respondent, so the join adds no shuffle.
        """
        respondents = (
            get_respondent_ids(self.fact) if respondents is None else respondents
        )
        bridges = ", ".join(f"'{question.bridge}'" for question in catalog.questions)
        choices_df = catalog.pack(self.links.filter(f"bridge IN ({bridges})"))
        if keep_all:
            return respondents.join(choices_df, "response_id", "left").withColumn(
                "choices", catalog.or_empty("choices")
            )
        return respondents.join(choices_df, "response_id")
