"""Merge new and corrected responses into an existing star schema. All merges are idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import repartition_small_scan, union_all
from tallystar.operators.joins import bloom_prefilter
from tallystar.operators.versions import build_scd2_history
from tallystar.questionnaire import (
    BRIDGES,
    FACT_COLUMNS,
    FACT_TABLE,
    LINK_COLUMNS,
    LIST_COLUMNS,
    REQUIRED_ANSWERS,
    VERSION_ORDER,
)
from tallystar.runtime import run_concurrently, materialize
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import Catalog, open_catalog
from tallystar.star.cleaning import (
    Rates,
    filter_accepted,
    build_fact_rows,
    get_latest_responses,
    with_validation_result,
)
from tallystar.star.storage import PARTITION_COLUMNS, unstored_links
from tallystar.star.stored import (
    get_current_respondents,
    get_respondent_ids,
    with_is_stored,
)

HISTORY_TABLE = "ResponseHistory"

_STORED_COLUMNS = (*FACT_COLUMNS[1:], "survey_year")
_REPORT_COLUMNS = (
    "survey_year",
    "country",
    "dev_type",
    "years_code",
    "language_count",
    "comp_total_usd",
)


def append_new_respondents(
    warehouse: Warehouse, accepted: DataFrame, catalog: Catalog
) -> None:
    """Append the latest accepted row of each response not yet in the fact table, along with its missing links.

    New ids are computed first, so a rerun reads no answers and shuffles only ids.
    """
    # An anti join would be pushed below the deduplication, sending all rows for an id to a single task.
    new_ids = materialize(
        with_is_stored(get_respondent_ids(accepted), warehouse.read(FACT_TABLE)).filter(
            "NOT is_stored"
        )
    )
    if new_ids.isEmpty():
        return
    candidates = build_fact_rows(
        bloom_prefilter(accepted, new_ids.select("response_id")),
        "survey_year",
        *VERSION_ORDER,
        *LIST_COLUMNS,
    )
    new_rows = materialize(
        get_latest_responses(candidates, *_STORED_COLUMNS, *LIST_COLUMNS).join(
            new_ids, "response_id"
        )
    )
    tables = {
        FACT_TABLE: new_rows.selectExpr("response_id", *_STORED_COLUMNS),
        BRIDGES: unstored_links(warehouse, new_rows, catalog),
    }
    with warehouse.load() as load:
        load.write_all(tables, partition_by=PARTITION_COLUMNS)


def idempotent_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily append twice on a copy of the star schema, and return row counts per respondent."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    with warehouse.load() as load:
        copies = {
            FACT_TABLE: tables.stored_respondents.drop("row_no"),
            BRIDGES: tables.stored_bridges,
        }
        load.write_all(copies, "ignore", PARTITION_COLUMNS)
    accepted = filter_accepted(
        repartition_small_scan(tables.responses), Rates(tables.rates)
    )
    catalog = open_catalog(tables.options)
    append_new_respondents(warehouse, accepted, catalog)
    append_new_respondents(warehouse, accepted, catalog)

    return (
        warehouse.read(FACT_TABLE)
        .groupBy("response_id")
        .agg(F.count("*").alias("fact_rows"), F.max("comp_total_usd").alias("max_usd"))
        .join(
            warehouse.read(BRIDGES).groupBy("response_id").count(),
            "response_id",
            "left",
        )
        .transform(with_is_stored, tables.stored_respondents)
        .selectExpr(
            "response_id",
            "NOT is_stored AS is_new",
            "fact_rows",
            "coalesce(count, 0) AS link_rows",
            "max_usd",
        )
    )


def merge_respondents(
    fact: DataFrame,
    responses: DataFrame,
    rates: Rates,
    columns: Sequence[str] = _STORED_COLUMNS,
) -> DataFrame:
    """Merge the latest responses into ``fact``, returning ``outcome`` and ``columns`` (null for deleted rows)."""
    values = F.struct(*columns)
    incoming = build_fact_rows(
        with_validation_result(responses, rates),
        "survey_year",
        "accepted",
        *VERSION_ORDER,
    )
    source = get_latest_responses(
        incoming, "accepted", F.when(F.col("accepted"), values).alias("new")
    )
    outcome_expr = """CASE WHEN accepted IS NULL THEN 'kept' WHEN NOT accepted THEN 'deleted'
                      WHEN old IS NULL THEN 'inserted' ELSE 'updated' END"""
    return (
        get_current_respondents(fact, values.alias("old"))
        .join(source, "response_id", "full")
        .filter("accepted OR old IS NOT NULL")
        .selectExpr(
            "response_id",
            f"{outcome_expr} AS outcome",
            "if(accepted IS NULL, old, new) AS merged",
        )
        .select("response_id", "outcome", "merged.*")
    )


def respondent_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the fact table, deleting respondents who no longer qualify."""
    tables = Tables(spark, data_dir)
    fact = tables.stored_respondents
    responses = repartition_small_scan(tables.responses)
    rates = Rates(tables.rates)
    merged = merge_respondents(fact, responses, rates)
    Warehouse(spark, output).write(
        FACT_TABLE, merged.filter("outcome <> 'deleted'").drop("outcome"), "overwrite"
    )
    # Recompute the merge for just the report columns, so the full fact table is written only once.
    return merge_respondents(fact, responses, rates, _REPORT_COLUMNS)


def merge_links(
    links: DataFrame, responses: DataFrame, rates: Rates, catalog: Catalog
) -> tuple[DataFrame, DataFrame]:
    """Replace each incoming response's links with those of its latest row. Return the merged links and the changes.

    Existing and incoming links are compared as sets, one row per response. Only dangling links, which
    these sets cannot represent, are handled row by row.
    """
    incoming = get_latest_responses(responses).withColumn("delivered", F.lit(True))
    incoming_choices = catalog.attach_choices(
        incoming, filter_accepted(responses, rates)
    )
    comparison = (
        catalog.pack(links)
        .withColumnRenamed("choices", "before")
        .join(incoming_choices, "response_id", "full")
        .withColumn("after", F.expr("if(delivered, choices, before)"))
        .select(
            "response_id",
            *(catalog.or_empty(column).alias(column) for column in ("before", "after")),
        )
    )
    dangling_query = (
        catalog.dangling(links).distinct().join(incoming, "response_id", "left")
    )
    choice_sets, dangling = run_concurrently(
        links.sparkSession,
        [lambda: materialize(comparison), lambda: materialize(dangling_query)],
    )

    def unpack_links(choices: Column) -> DataFrame:
        return catalog.unpack(
            choice_sets.select("response_id", choices.alias("choices"))
        ).select(*LINK_COLUMNS)

    merged = unpack_links(F.col("after")).unionByName(
        dangling.filter("delivered IS NULL").select(*LINK_COLUMNS)
    )
    changes = (
        ("insert", unpack_links(catalog.difference("after", "before"))),
        ("delete", unpack_links(catalog.difference("before", "after"))),
        ("delete", dangling.filter("delivered").select(*LINK_COLUMNS)),
    )
    return merged, union_all(
        df.withColumn("change_kind", F.lit(kind)) for kind, df in changes
    )


def bridge_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the deliveries into the bridge tables, and return the inserted and deleted links."""
    tables = Tables(spark, data_dir)
    merged, changes = merge_links(
        tables.stored_bridges,
        repartition_small_scan(tables.responses),
        Rates(tables.rates),
        open_catalog(tables.options),
    )
    Warehouse(spark, output).write(BRIDGES, merged, "overwrite", partition_by="bridge")
    return changes


def build_answer_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each response's required answers."""
    return build_scd2_history(
        responses, "response_id", VERSION_ORDER, REQUIRED_ANSWERS, time="landed_at"
    )


def response_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each response, with its validity period and changed columns."""
    history = build_answer_history(Tables(spark, data_dir).responses)
    stored = Warehouse(spark, output).write(HISTORY_TABLE, history, "overwrite")
    return stored.select(
        "response_id",
        "version_no",
        "delivery_id",
        "valid_from",
        "valid_to",
        "changed_columns",
        "comp_total",
    )
