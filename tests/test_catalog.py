"""Test that both catalog implementations produce the same links, and that batched and per-question runs match."""

import pytest

from tallystar.definitions import build_definition_sql
from tallystar.functions import bitsets
from tallystar.jobs import JOBS
from tallystar.operators.frames import literal_frame, union_all
from tallystar.questionnaire import LIST_QUESTIONS
from tallystar.sources.tables import Tables
from tallystar.star.catalog import open_catalog
from tallystar.star.items import explode_items, find_unmatched_items
from tests.support import assert_same_rows, query_expected_table, collect_sorted_rows


def test_batched_bridges_match_per_question_bridges(spark, small_dir):
    tables = Tables(spark, small_dir)
    per_question_df = union_all(
        open_catalog(tables.options, [question]).links(tables.responses)
        for question in LIST_QUESTIONS
    )
    assert collect_sorted_rows(
        open_catalog(tables.options).links(tables.responses)
    ) == collect_sorted_rows(per_question_df)


def test_matched_and_unmatched_item_counts_sum_to_total(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    matched_count = open_catalog(tables.options).matched_items(tables.responses).count()
    assert (
        matched_count + find_unmatched_items(tables.responses, tables.options).count()
        == explode_items(tables.responses).count()
    )


def test_bitsets_preserve_slots_across_word_boundaries(spark):
    rows = [(1, [0, 63, 64, 127, 128, 129]), (2, [63, 63]), (3, [])]
    bitsets_df = literal_frame(spark, rows, "id int, slots array<int>").select(
        "id", bitsets.from_array("slots", 130).alias("bits")
    )
    assert collect_sorted_rows(bitsets.explode_members(bitsets_df, "bits", 130)) == [
        (1, slot) for slot in rows[0][1]
    ] + [(2, 63)]
    assert collect_sorted_rows(
        bitsets_df.select("id", bitsets.count_among("bits", [1, 63, 127, 129]))
    ) == [(1, 3), (2, 1), (3, 0)]
    assert collect_sorted_rows(
        bitsets_df.select("id", bitsets.to_array("bits", 130))
    ) == [rows[0], (2, [63]), (3, [])]
    assert (
        bitsets_df.filter("id = 2")
        .select(bitsets.to_bit_string("bits", 130))
        .first()[0]
        == "0" * 63 + "1" + "0" * 66
    )


@pytest.mark.parametrize(
    "name",
    [
        "idempotent_append",
        "bridge_upsert",
        "warehouse_repair",
        "pay_by_option",
        "option_adoption_trend",
        "option_cohort",
        "derived_dimensions",
        "copied_response_rings",
        "pay_outliers",
        "pay_at_landing_rate",
        "respondent_wide_mart",
        "used_versus_wanted",
        "language_switch_flows",
        "csv_star_load",
        "careless_responses",
        "stream_option_pay",
        "stream_distinct_bridges",
        "option_pairs",
        "frequent_option_sets",
        "pay_feature_table",
    ],
)
def test_jobs_match_sql_definitions_when_tables_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("tallystar.star.catalog.MAX_SLOTS", 1)
    monkeypatch.setattr("tallystar.operators.joins.BROADCAST_ROWS", 1)
    assert_same_rows(
        JOBS[name](spark, awkward_dir).toArrow(),
        query_expected_table(awkward_dir, build_definition_sql(name)),
    )
