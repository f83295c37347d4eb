"""Tests for warehouse state after correction, erasure and seed jobs, and for other jobs' auxiliary tables."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallystar.operators.frames import literal_frame
from tallystar.plans.loading.corrections import (
    delivery_rollback,
    resolve_merge_targets,
    option_merge,
    roll_back_deliveries,
)
from tallystar.plans.loading.erasure import (
    ERASURE_AUDIT_TABLE,
    erase_respondents,
    respondent_erasure,
)
from tallystar.plans.loading.exports import AUDIT_TABLE
from tallystar.plans.loading.merges import HISTORY_TABLE, response_history
from tallystar.plans.loading.waves import new_wave_refresh
from tallystar.plans.models.feature_table import (
    COUNTRY_TABLE,
    FLAG_TABLE,
    MEAN_TABLE,
    pay_feature_table,
)
from tallystar.plans.reports.release import LEVEL_TABLE, public_microdata_release
from tallystar.questionnaire import BRIDGES, FACT_TABLE, REQUIRED_ANSWERS, ROW_KEY
from tallystar.sources.seed_script import InvalidScriptError, parse_seed_script
from tallystar.sources.tables import Tables
from tallystar.star.catalog import open_catalog
from tallystar.star.cleaning import Rates
from tests.awkward import (
    make_edge_case_tables,
    make_export_lines,
    make_response,
    write_tables,
)
from tests.brute_force import load_choice_sets, defined_frame
from tests.support import collect_sorted_rows, task_totals

CREATE_TABLE_SQL = (
    'CREATE TABLE "OS" (id SERIAL PRIMARY KEY, name TEXT UNIQUE NOT NULL);'
)
INSERT_SQL_PREFIX = 'INSERT INTO "OS" (name) VALUES '


def get_lookup_tables() -> dict:
    return {
        name: make_edge_case_tables()[name] for name in ("answer_options", "fx_rates")
    }


def test_rollbacks_restore_previous_versions_and_are_cumulative(
    spark, warehouse, tmp_path
):
    default_answers = dict.fromkeys(REQUIRED_ANSWERS, "NA")
    rows = [
        default_answers
        | make_response(1, n, comp_total=str(n), language_worked=language)
        for n, language in ((1, "Go"), (2, "Rust"))
    ]
    data_dir = write_tables(
        tmp_path,
        survey_responses=rows
        + [make_response(response_id, 3) for response_id in range(10)],
        **get_lookup_tables(),
    )
    outcomes = collect_sorted_rows(
        delivery_rollback(spark, data_dir, warehouse.root).filter("response_id < 2")
    )
    assert outcomes == [
        (0, "removed", None, None, None, 0),
        (1, "restored", 2, 1, 2.0, 1),
    ]
    tables = Tables(spark, data_dir)
    second_delivery_df = literal_frame(spark, [(2,)], "delivery_id bigint")
    roll_back_deliveries(
        warehouse,
        second_delivery_df,
        tables.responses,
        Rates(tables.rates),
        open_catalog(tables.options),
    )
    assert collect_sorted_rows(
        warehouse.read(FACT_TABLE).select("response_id", "comp_total_usd")
    ) == [(1, 1.0)]
    assert collect_sorted_rows(warehouse.read(BRIDGES)) == [
        ("RespondentLanguage", 1, 1)
    ]


def test_option_merge_leaves_no_pending_merges(spark, awkward_dir, warehouse):
    option_merge(spark, awkward_dir, warehouse.root)
    assert resolve_merge_targets(
        Tables(spark, awkward_dir).option_merges, Tables(spark, warehouse.root).options
    ).isEmpty()


def test_option_merge_shuffles_responses_instead_of_links(spark, tmp_path):
    options = [("OS", option, f"os {option}") for option in range(100)]
    links = [
        (response_id, "RespondentOS", option)
        for response_id in range(300)
        for option in range(100)
    ]
    data_dir = write_tables(
        tmp_path,
        answer_options=options,
        stored_bridges=links,
        option_merges=[("OS", 0, 1)],
    )
    with task_totals(spark, tmp_path) as metrics:
        counts = collect_sorted_rows(
            option_merge(spark, data_dir).select("links_before", "links_after")
        )
    assert counts == [(300, 0)] + [(300, 300)] * 99
    assert 0 < metrics["rows_shuffled"] < len(links) / 10


@pytest.mark.parametrize("max_slots", [1, 64])
def test_option_merge_keeps_one_copy_of_null_and_orphaned_links(
    spark, warehouse, tmp_path, monkeypatch, max_slots
):
    monkeypatch.setattr("tallystar.star.catalog.MAX_SLOTS", max_slots)
    options = [
        *(("OS", option, f"os {option}") for option in range(64)),
        ("OS", None, "no id"),
        ("OS", 3, None),
    ]
    bridge = "RespondentOS"
    unchanged_links = [
        (1, bridge, 2),
        (1, bridge, 3),
        (1, bridge, 99),
        (1, bridge, None),
        (1, None, 1),
        (1, None, None),
        (None, bridge, 2),
    ]
    links = [*unchanged_links, (1, bridge, 1), (2, bridge, 1), (None, bridge, 1)] * 2
    data_dir = write_tables(
        tmp_path,
        answer_options=options,
        stored_bridges=links,
        option_merges=[("OS", 1, 2)],
    )
    counts_df = option_merge(spark, data_dir, warehouse.root).filter(
        f"bridge = '{bridge}' AND option_id <> 3"
    )
    assert collect_sorted_rows(
        counts_df.select("option_id", "links_before", "links_after")
    ) == [(1, 2, 0), (2, 1, 3), (99, 1, 1)]
    written_df = warehouse.read(BRIDGES).select("response_id", "bridge", "option_id")
    assert Counter(collect_sorted_rows(written_df)) == Counter(
        [*unchanged_links, (2, bridge, 2)]
    )


def test_option_merge_deduplicates_links_when_options_are_empty(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_bridges=[(1, "RespondentOS", 1)] * 2)
    assert collect_sorted_rows(option_merge(spark, data_dir)) == [
        ("RespondentOS", 1, None, None, 1, 1)
    ]


def test_erasure_purges_own_files_and_only_reports_files_from_other_runs(
    spark, awkward_dir, warehouse
):
    respondent_erasure(spark, awkward_dir, warehouse.root)
    erased_ids = {
        response_id for response_id, _ in make_edge_case_tables()["erasure_requests"]
    }
    files = [
        file
        for file in Path(warehouse.root).rglob("*.parquet")
        if ERASURE_AUDIT_TABLE not in file.parts
    ]
    stored_ids = {
        response_id
        for file in files
        for response_id in pq.ParquetFile(file)
        .read()
        .to_pydict()
        .get("response_id", ())
    }
    assert stored_ids and not stored_ids & erased_ids
    unpurged_paths = erase_respondents(
        warehouse, Tables(spark, awkward_dir).erasure_requests
    )
    assert len(unpurged_paths) == 5 and all(
        file.exists() and str(file).startswith(tuple(unpurged_paths)) for file in files
    )


def test_erasure_scans_links_once_to_copy_and_once_to_erase(spark, tmp_path):
    links = [
        (response_id, "RespondentOS", option)
        for response_id in range(100)
        for option in range(50)
    ]
    data_dir = write_tables(
        tmp_path, stored_bridges=links, erasure_requests=[(7, None)]
    )
    with task_totals(spark, tmp_path) as metrics:
        audit_rows = collect_sorted_rows(respondent_erasure(spark, data_dir))
    assert audit_rows == [(7, None, 0, 50, 0, 0, 0), (None, None, 0, 4950, 0, 0, 0)]
    assert 2 * len(links) <= metrics["rows_read"] < 2.1 * len(links)


def test_new_wave_parses_year_from_object_key_and_keeps_last_duplicate(
    spark, warehouse, tmp_path
):
    files = {
        "raw-data/b-2026-13-99.csv": [
            make_response(1, comp_total=pay, language_worked="Go") for pay in ("9", "7")
        ],
        "raw-data/a-2027-01-01.csv": [
            make_response(1, language_worked="Rust"),
            make_response(2, language_worked="Go"),
        ],
        "raw-data/undated.csv": [make_response(3, language_worked="Go")],
    }
    lines = [
        (key, line_no, text)
        for key, rows in files.items()
        for line_no, text in enumerate(make_export_lines(rows), 1)
    ]
    existing_rows = [
        {"row_no": 50, "response_id": 1, "survey_year": 2020, "comp_total_usd": 1.0}
    ]
    data_dir = write_tables(
        tmp_path,
        export_lines=lines,
        stored_respondents=existing_rows,
        **get_lookup_tables(),
    )
    report_df = new_wave_refresh(spark, data_dir, warehouse.root).select(
        "survey_year", "option_id", "median_pay"
    )
    assert collect_sorted_rows(report_df) == [
        (2026, 1, 7.0),
        (2026, 2, 7.0),
        (2027, 1, 50000.0),
    ]
    assert collect_sorted_rows(warehouse.read(AUDIT_TABLE).select("status")) == [
        ("ok",),
        ("ok",),
        ("undated",),
    ]


def test_microdata_release_accounts_for_every_paid_respondent(
    spark, awkward_dir, warehouse
):
    released_counts_df = (
        public_microdata_release(spark, awkward_dir, warehouse.root)
        .groupBy("hidden_answers")
        .count()
    )
    levels_df = warehouse.read(LEVEL_TABLE)
    assert collect_sorted_rows(
        levels_df.filter("NOT withheld").drop("withheld")
    ) == collect_sorted_rows(released_counts_df)
    assert levels_df.groupBy().sum("respondents").first()[0] == len(
        defined_frame(awkward_dir, "paid_rows")
    )


@pytest.mark.parametrize(
    "ending",
    [
        "('a'), ('a');",
        "(NULL);",
        "('a')",
        "('a);",
        "('a'); DROP TABLE x;",
        CREATE_TABLE_SQL,
    ],
)
def test_invalid_seed_script_is_rejected(ending):
    with pytest.raises(InvalidScriptError):
        parse_seed_script(CREATE_TABLE_SQL + INSERT_SQL_PREFIX + ending)


def test_history_versions_retain_all_answers_from_source_row(
    spark, awkward_dir, warehouse
):
    response_history(spark, awkward_dir, warehouse.root)
    history_df = warehouse.read(HISTORY_TABLE).select(*ROW_KEY, *REQUIRED_ANSWERS)
    assert history_df.count() > 0
    assert history_df.exceptAll(
        Tables(spark, awkward_dir).responses.select(*history_df.columns)
    ).isEmpty()


def test_feature_table_writes_training_statistics_and_flag_order(
    spark, awkward_dir, warehouse
):
    features_df = pay_feature_table(spark, awkward_dir, warehouse.root)
    train_pdf = defined_frame(awkward_dir, "paid_rows").query("response_id % 5 != 0")
    mean_years = {
        name: train_pdf[name][train_pdf[name] >= 0].mean()
        for name in ("years_code", "work_exp")
    }
    assert dict(collect_sorted_rows(warehouse.read(MEAN_TABLE))) == pytest.approx(
        {"log_pay": np.log(train_pdf.pay).mean(), **mean_years}
    )
    log_pay_by_country = np.log(train_pdf.pay).groupby(train_pdf.country.fillna("null"))
    stored_stats = {
        country: stats
        for country, *stats in collect_sorted_rows(
            warehouse.read(COUNTRY_TABLE).fillna("null")
        )
    }
    assert stored_stats == {
        country: pytest.approx([len(log_pay), log_pay.sum()])
        for country, log_pay in log_pay_by_country
    }
    flags = collect_sorted_rows(warehouse.read(FLAG_TABLE))
    choice_sets = load_choice_sets(awkward_dir)
    for response_id, bits in collect_sorted_rows(
        features_df.select("response_id", "option_flags")
    ):
        assert {flag[1:3] for flag in flags if bits[flag[0] - 1] == "1"} == set(
            choice_sets.get(response_id, ())
        )
