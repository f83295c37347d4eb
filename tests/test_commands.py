"""End-to-end CLI tests, from landing files to warehouse tables and reports."""

import os
import shutil

import pytest

from tallystar.cli import STREAMS, main
from tallystar.jobs import JOBS, JOBS_BY_TOPIC
from tallystar.questionnaire import FACT_TABLE
from tallystar.sources.tables import Tables
from tallystar.star.stored import get_paid_respondents
from tallystar.streaming.intake import summarize_loaded_exports
from tests.awkward import (
    HEADER,
    LINE,
    make_export_lines,
    write_landing_file,
    make_response,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def lookups(awkward_dir) -> list[str]:
    return [
        "--rates",
        f"{awkward_dir}/fx_rates.parquet",
        "--options",
        f"{awkward_dir}/answer_options.parquet",
    ]


@pytest.mark.parametrize("command", ["load", "intake"])
def test_exports_with_hidden_paths_are_loaded_once(
    warehouse, lookups, tmp_path, command
):
    keys = [
        "a.csv",
        "_b.csv",
        "_2025/c.csv",
        ".d.csv",
        "_day=1/e.csv",
        "_metadata/f.csv",
        "_metadata.csv",
    ]
    for response_id, key in enumerate([*keys, "_g.tmp", "../_drafts/h.csv"]):
        write_landing_file(
            tmp_path / "landing",
            f"raw-data/{key}",
            make_export_lines([make_response(response_id)]),
        )
    for _ in range(2 if command == "intake" else 1):
        main([command, str(tmp_path / "landing"), warehouse.root, *lookups])
    assert collect_sorted_rows(warehouse.read(FACT_TABLE).select("response_id")) == [
        (response_id,) for response_id in range(len(keys))
    ]


def test_last_duplicate_in_file_is_the_current_record(
    spark, warehouse, lookups, tmp_path
):
    rows = [
        make_response(response_id, comp_total=pay)
        for pay in ("100", "200")
        for response_id in range(200)
    ]
    main(
        [
            "load",
            str(
                write_landing_file(tmp_path, "_corrected.csv", make_export_lines(rows))
            ),
            warehouse.root,
            *lookups,
        ]
    )
    assert len(warehouse.read(FACT_TABLE).columns) == 31
    assert collect_sorted_rows(
        get_paid_respondents(Tables(spark, warehouse.root).stored_respondents)
    ) == [(n, 200) for n in range(200)]


@pytest.mark.parametrize(
    ("target", "flag"),
    [("folder", "--header-names"), ("jdbc:none", "--survey-year=2025")],
)
def test_load_rejects_inapplicable_flags(landing, lookups, target, flag):
    with pytest.raises(SystemExit, match="does not apply"):
        main(["load", str(landing), target, flag, *lookups])


def test_load_fails_when_rates_file_contains_error_response(
    spark, landing, warehouse, tmp_path
):
    with pytest.raises(SystemExit, match="holds no exchange rates"):
        main(
            [
                "load",
                str(landing),
                warehouse.root,
                "--rates",
                str(write_landing_file(tmp_path, "rates.json", ['{"error": true}'])),
            ]
        )


def test_intake_command_loads_each_file_once_regardless_of_mtime(
    landing, warehouse, lookups
):
    command = ["intake", str(landing), warehouse.root, *lookups]
    main(command)
    main(command)
    assert warehouse.write_count(FACT_TABLE) == 1
    os.utime(
        write_landing_file(landing, "raw-data/restored.csv", [HEADER, LINE, LINE]),
        (1e9, 1e9),
    )
    main(command)
    assert collect_sorted_rows(summarize_loaded_exports(warehouse)) == [
        ("raw-data/a b+c%.csv", 1, 1, 1, 50000.0),
        ("raw-data/deep/shuffled.csv", 1, 1, 2, 50000.0),
        ("raw-data/restored.csv", 2, 2, 1, 100000.0),
    ]


@pytest.mark.parametrize("stream", STREAMS)
def test_follow_command_processes_each_file_once(
    spark, awkward_dir, warehouse, lookups, tmp_path, stream
):
    shutil.copy(f"{awkward_dir}/survey_responses.parquet", tmp_path / "day-1.parquet")
    if stream == "estimates":
        main(["run", "pay_ridge_model", awkward_dir, "--output", warehouse.root])
    for _ in range(2):
        main(["follow", stream, f"{tmp_path}/day-*", warehouse.root, *lookups])
    assert warehouse.has_load(f"{stream}-0") and not warehouse.has_load(f"{stream}-1")
    assert not any(warehouse.read(table).isEmpty() for table in warehouse.tables())


def test_sql_command_resolves_tables_by_name(
    spark, landing, warehouse, lookups, tmp_path
):
    main(["load", str(landing), warehouse.root, *lookups])
    query = """SELECT name, sum(comp_total_usd) AS pay, (SELECT count(*) FROM Database) AS databases
               FROM Respondent NATURAL JOIN RespondentLanguage JOIN ProgrammingLanguage ON option_id = id
               GROUP BY name"""
    main(["sql", warehouse.root, query, "--result", str(tmp_path / "answer")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Go", 100000.0, 7),
        ("Rust", 50000.0, 7),
    ]


def test_jobs_command_describes_every_job(capsys):
    main(["jobs"])
    assert {line.split()[0] for line in capsys.readouterr().out.splitlines()} == {
        *JOBS,
        *JOBS_BY_TOPIC,
    }
