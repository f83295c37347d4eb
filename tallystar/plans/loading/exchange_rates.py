"""Load exchange rate history, and convert pay at historical or current rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.numbers import convert_to_usd
from tallystar.operators.periods import as_of_join, explode_effective_days
from tallystar.questionnaire import FACT_TABLE, MAX_PAY_USD, VERSION_ORDER
from tallystar.sources.rate_service import find_invalid_payloads, parse_quotes
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.cleaning import Rates, with_reported_pay
from tallystar.star.stored import current_rows

DAILY_RATE_TABLE = "DailyRate"
QUARANTINED_PAYLOAD_TABLE = "QuarantinedPayload"


def _last_fetch_date(snapshots: DataFrame) -> Column:
    """Return the date of the latest fetch, whether or not it succeeded."""
    return F.lit(snapshots.agg(F.max("fetched_at").cast("string")).first()[0]).cast(
        "date"
    )


def build_daily_rates(snapshots: DataFrame) -> DataFrame:
    """Return each currency's daily closing rate from its first quote to the latest fetch, forward-filling gaps."""
    return (
        explode_effective_days(
            parse_quotes(snapshots), "code", "fetched_at", _last_fetch_date(snapshots)
        )
        .filter("valid_until IS NULL OR date(valid_until) > day")
        .selectExpr(
            "code",
            "day AS rate_date",
            "rate",
            "fetched_at",
            "datediff(day, date(fetched_at)) AS age_days",
        )
    )


def rates_history_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a gap-free table of daily rates, and quarantine invalid payloads."""
    snapshots = Tables(spark, data_dir).rate_snapshots
    warehouse = Warehouse(spark, output)
    tables = {
        DAILY_RATE_TABLE: build_daily_rates(snapshots),
        QUARANTINED_PAYLOAD_TABLE: find_invalid_payloads(snapshots),
    }
    with warehouse.load() as load:
        load.write_all(tables, "overwrite")
    return warehouse.read(DAILY_RATE_TABLE)


def convert_pay_as_of_landing(responses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Convert each distinct row's pay to USD at the latest rate fetched as of its file's landing time."""
    reported_pay = (
        with_reported_pay(responses)
        .select(*VERSION_ORDER, "response_id", "landed_at", "code", "amount")
        .distinct()
    )
    pay_with_rates = as_of_join(
        reported_pay,
        parse_quotes(snapshots),
        "code",
        "landed_at",
        "fetched_at",
        _last_fetch_date(snapshots),
    )
    pay_usd = convert_to_usd(F.col("amount"), F.col("rate"))
    return pay_with_rates.select(
        *VERSION_ORDER,
        "response_id",
        "code",
        "fetched_at",
        "rate",
        pay_usd.alias("comp_total_usd"),
    )


def pay_at_landing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay in USD at point-in-time rates, so that a backfill matches the daily runs."""
    tables = Tables(spark, data_dir)
    return convert_pay_as_of_landing(tables.responses, tables.rate_snapshots)


def revalue_pay(fact: DataFrame, rates: Rates) -> DataFrame:
    """Return the current fact rows with ``old_usd``, ``new_usd`` and ``outcome``, updating pay on restated rows."""
    outcome_expr = f"""CASE WHEN new_usd IS NULL THEN 'unconvertible' WHEN new_usd > {MAX_PAY_USD} THEN 'over_bound'
                       WHEN abs(new_usd - old_usd) < 0.005D THEN 'same' ELSE 'restated' END"""
    return (
        rates.convert(current_rows(fact).withColumnRenamed("comp_total_usd", "old_usd"))
        .withColumnRenamed("comp_total_usd", "new_usd")
        .withColumn("outcome", F.expr(outcome_expr))
        .withColumn(
            "comp_total_usd", F.expr("if(outcome = 'restated', new_usd, old_usd)")
        )
        .selectExpr(*fact.columns, "old_usd", "new_usd", "outcome")
    )


def pay_revaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate stored pay, originally converted on different dates, at the current rates."""
    tables = Tables(spark, data_dir)
    revalued = revalue_pay(tables.stored_respondents, Rates(tables.rates))
    restated = revalued.filter("outcome <> 'over_bound'").drop(
        "old_usd", "new_usd", "outcome"
    )
    Warehouse(spark, output).write(FACT_TABLE, restated, "overwrite")
    return revalued.select("response_id", "old_usd", "new_usd", "outcome")
