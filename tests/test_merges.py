"""Tests for the output tables and idempotency of the maintenance jobs."""

import pytest

from tallystar.plans.loading.cleaning import REJECTED_TABLE, rejected_responses
from tallystar.plans.loading.dimensions import (
    derive_star_vocabulary,
    dimension_extend,
    add_frequent_options,
)
from tallystar.plans.loading.exchange_rates import (
    QUARANTINED_PAYLOAD_TABLE,
    pay_revaluation,
    rates_history_load,
)
from tallystar.plans.loading.merges import (
    bridge_upsert,
    merge_links,
    merge_respondents,
    respondent_upsert,
)
from tallystar.plans.quality.integrity import QUARANTINED_LINK_TABLE, warehouse_repair
from tallystar.questionnaire import BRIDGES, FACT_COLUMNS, FACT_TABLE, LINK_COLUMNS
from tallystar.sources.tables import Tables
from tallystar.star.catalog import OPTION_KEY, open_catalog
from tallystar.star.cleaning import Rates
from tallystar.star.items import explode_items
from tests.awkward import write_tables
from tests.support import collect_sorted_rows


def test_respondent_upsert_writes_one_row_per_response_and_is_idempotent(
    spark, small_dir, warehouse
):
    outcomes_df = respondent_upsert(spark, small_dir, warehouse.root)
    fact_df = warehouse.read(FACT_TABLE)
    assert fact_df.columns == [*FACT_COLUMNS, "survey_year"]
    assert collect_sorted_rows(fact_df.select("response_id")) == collect_sorted_rows(
        outcomes_df.filter("outcome <> 'deleted'").select("response_id")
    )
    tables = Tables(spark, small_dir)
    rerun_df = merge_respondents(
        Tables(spark, warehouse.root).stored_respondents,
        tables.responses,
        Rates(tables.rates),
    )
    assert collect_sorted_rows(rerun_df.drop("outcome")) == collect_sorted_rows(fact_df)


@pytest.mark.parametrize("job", [respondent_upsert, pay_revaluation])
def test_fact_rewrite_report_prunes_unused_columns(
    spark, small_dir, warehouse, job, capsys
):
    job(spark, small_dir, warehouse.root).explain("formatted")
    plan = capsys.readouterr().out
    assert "stored_respondents.parquet" in plan and "industry" not in plan
    assert "industry" in warehouse.read(FACT_TABLE).columns


def test_bridge_upsert_applies_reported_changes_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    changed_links = set(
        collect_sorted_rows(
            bridge_upsert(spark, awkward_dir, warehouse.root).select(*LINK_COLUMNS)
        )
    )
    tables = Tables(spark, awkward_dir)
    merged_df = warehouse.read(BRIDGES)
    assert collect_sorted_rows(merged_df) == sorted(
        set(collect_sorted_rows(tables.stored_bridges.select(*LINK_COLUMNS)))
        ^ changed_links
    )
    assert merge_links(
        merged_df, tables.responses, Rates(tables.rates), open_catalog(tables.options)
    )[1].isEmpty()


def test_repair_quarantines_dropped_links_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    warehouse_repair(spark, awkward_dir, warehouse.root)
    all_links_df = warehouse.read(BRIDGES).union(
        warehouse.read(QUARANTINED_LINK_TABLE).drop("reason")
    )
    assert collect_sorted_rows(all_links_df) == collect_sorted_rows(
        Tables(spark, awkward_dir).stored_bridges.select(*LINK_COLUMNS).distinct()
    )
    assert (
        warehouse_repair(spark, warehouse.root)
        .filter("fact_rows_removed + links_removed > 0")
        .isEmpty()
    )


def test_dimension_extend_is_idempotent(spark, awkward_dir, warehouse):
    dimension_extend(spark, awkward_dir, warehouse.root)
    rerun_df = add_frequent_options(
        Tables(spark, awkward_dir).responses, Tables(spark, warehouse.root).options
    )
    assert rerun_df.filter("is_new").isEmpty()


@pytest.mark.parametrize("one_in", [1, 200, 2000])
def test_derived_bridges_join_back_to_source_items(
    spark, awkward_dir, warehouse, one_in
):
    derive_star_vocabulary(warehouse, Tables(spark, awkward_dir).responses, one_in)
    derived_tables = Tables(spark, warehouse.root)
    joined_df = derived_tables.stored_bridges.join(
        open_catalog(derived_tables.options).table, OPTION_KEY
    )
    source_items_df = (
        explode_items(Tables(spark, awkward_dir).responses, "response_id")
        .drop("dimension")
        .distinct()
    )
    assert collect_sorted_rows(
        joined_df.select("response_id", "bridge", "option_name")
    ) == collect_sorted_rows(source_items_df)


def test_revaluation_updates_only_restated_pay(spark, tmp_path, warehouse):
    stored_pay = [
        ("USD", "10", 10.004),
        ("USD", "10", 12.0),
        ("GONE", "10", 3.0),
        ("USD", "2000000", 5.0),
    ]
    fact_rows = [
        {
            "row_no": n,
            "response_id": n,
            "currency": currency,
            "comp_total": amount,
            "comp_total_usd": amount_usd,
        }
        for n, (currency, amount, amount_usd) in enumerate(stored_pay)
    ]
    pay_revaluation(
        spark,
        write_tables(tmp_path, stored_respondents=fact_rows, fx_rates=[("USD", 1.0)]),
        warehouse.root,
    )
    assert collect_sorted_rows(
        warehouse.read(FACT_TABLE).select("row_no", "comp_total_usd")
    ) == [(0, 10.004), (1, 10.0), (2, 3.0)]


def test_rates_load_quarantines_incomplete_or_non_usd_payloads(
    spark, awkward_dir, warehouse
):
    rates_history_load(spark, awkward_dir, warehouse.root)
    quarantined_df = warehouse.read(QUARANTINED_PAYLOAD_TABLE).select("payload")
    valid_df = (
        Tables(spark, awkward_dir)
        .rate_snapshots.select("payload")
        .subtract(quarantined_df)
    )
    assert (valid_df.count(), quarantined_df.distinct().count()) == (4, 10)


def test_rejected_rows_are_stored_with_all_source_columns(spark, small_dir, warehouse):
    rejected_responses(spark, small_dir, warehouse.root)
    assert (
        warehouse.read(REJECTED_TABLE)
        .drop("reason")
        .exceptAll(Tables(spark, small_dir).responses)
        .isEmpty()
    )
