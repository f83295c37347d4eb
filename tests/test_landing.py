"""Tests for reading real CSV files from a landing directory."""

import csv
import itertools
import re

import pytest
from pyspark.sql import functions as F

from tallystar.definitions import build_definition_sql
from tallystar.functions.text_formats import parse_csv_line
from tallystar.jobs import JOBS
from tallystar.operators.frames import literal_frame
from tallystar.plans.loading.exports import stage_exports
from tallystar.sources.landing import LandedExports, read_landing_lines, restore_exports
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import ORDER_COLUMN
from tallystar.star.cleaning import (
    Rates,
    filter_accepted,
    drop_blanked,
    build_fact_rows,
)
from tallystar.streaming.intake import summarize_loaded_exports, take_in_exports
from tests.awkward import (
    HEADER,
    LINE,
    make_edge_case_tables,
    make_export_lines,
    write_landing_file,
    make_response,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    query_expected_table,
    collect_sorted_rows,
    settings,
    task_totals,
)


def test_each_file_is_parsed_with_its_own_header(spark, landing):
    exports = LandedExports.parse(read_landing_lines(spark, str(landing)))
    assert collect_sorted_rows(
        exports.records().select(
            "object_key", "response_id", "country", "language_worked"
        )
    ) == [
        ("raw-data/a b+c%.csv", 1, 'Isle, "North"', "Go"),
        ("raw-data/deep/shuffled.csv", 2, None, "Rust;Go"),
    ]
    assert collect_sorted_rows(exports.bad_lines().drop("object_key")) == [
        (3, "shape", LINE[:-9]),
        (4, "blank", ""),
        (5, "header", HEADER),
    ]
    assert collect_sorted_rows(exports.audit().filter("status <> 'ok'")) == [
        ("raw-data/lacking.csv", "refused", "Age", "", 1)
    ]


def test_read_tolerates_non_utf8_files(spark, tmp_path):
    # These corrupt files are synthetic test data. Opening the invalid gzip archive would raise an error.
    raw_dir = write_landing_file(
        tmp_path, "raw-data/broken.csv.gz", ["no archive"]
    ).parent
    (raw_dir / "empty.csv").write_bytes(b"")
    (raw_dir / "binary.csv").write_bytes(bytes(range(255, -1, -1)) * 9)
    for encoding in ("utf-16", "latin-1"):
        (raw_dir / f"{encoding}.csv").write_bytes(
            f"{HEADER}\n{LINE.replace('Isle', 'Île')}".encode(encoding)
        )
    exports = LandedExports.parse(read_landing_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(exports.records().select("object_key", "country")) == [
        ("raw-data/latin-1.csv", '\ufffdle, "North"')
    ]
    assert exports.audit().filter("status = 'refused'").count() == 2


@pytest.mark.parametrize("in_parts", [False, True])
def test_large_export_is_split_across_partitions_and_preserves_line_numbers(
    spark, tmp_path, in_parts
):
    lines = [HEADER] + [
        f"bad {line_no}" if line_no % 7 == 0 else LINE for line_no in range(2, 400)
    ]
    if in_parts:
        rows = (("raw-data/big.csv", *line) for line in enumerate(lines, 1))
        archive_df = literal_frame(
            spark, rows, "object_key string, line_no int, line_text string"
        )
        restore_exports(archive_df, str(tmp_path), lines_per_part=35)
    else:
        write_landing_file(tmp_path, "raw-data/big.csv", lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_landing_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 10
        with LandedExports.parse(lines_df, [str(tmp_path)]).staged() as exports:
            assert exports.records().count() == lines.count(LINE)
            bad_lines = collect_sorted_rows(
                exports.bad_lines().select("line_no", "line_text")
            )
    assert bad_lines == [(n, f"bad {n}") for n in range(7, 400, 7)]


def test_staged_lines_are_counted_once_for_both_records_and_bad_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    write_landing_file(
        tmp_path / "landing",
        "raw-data/a.csv",
        [HEADER, *[LINE] * 200, "", "bad", "bad"],
    )
    write_landing_file(tmp_path / "landing", "raw-data/b.csv", [HEADER])
    write_landing_file(tmp_path / "landing", "raw-data/c.csv", [HEADER, "bad", LINE])
    with LandedExports.read(spark, str(tmp_path / "landing")).staged() as exports:
        with task_totals(spark, tmp_path) as metrics:
            positions = collect_sorted_rows(
                exports.ordered_records().select(ORDER_COLUMN)
            )
            bad_lines = collect_sorted_rows(
                exports.bad_lines().select("line_no", "line_text")
            )
    assert positions == [(position,) for position in (*range(1, 201), 205)]
    assert bad_lines == [(2, "bad"), (202, ""), (203, "bad"), (204, "bad")]
    assert 0 < metrics["rows_read"] < 3 * len(positions)


def test_rejected_records_are_staged_with_null_answers(spark, tmp_path, awkward_dir):
    rejected = [
        make_response(2, attention_check="NA"),
        make_response(3, comp_total="lots"),
        make_response(4, comp_total="5000000"),
    ]
    write_landing_file(
        tmp_path, "raw-data/a.csv", make_export_lines([make_response(1), *rejected])
    )
    raw_exports = LandedExports.read(spark, str(tmp_path))
    rates = Rates(Tables(spark, awkward_dir).rates)
    with stage_exports(raw_exports, rates) as exports:
        records_df = exports.records()
        assert (
            collect_sorted_rows(build_fact_rows(drop_blanked(records_df)))
            == collect_sorted_rows(
                build_fact_rows(filter_accepted(raw_exports.records(), rates))
            )
            != []
        )
        blanked_rows = collect_sorted_rows(
            records_df.filter("response_id > 1").drop("object_key", "response_id")
        )
    assert [set(row) for row in blanked_rows] == [{None}] * 3


@pytest.mark.parametrize(("in_parts", "loads"), [(False, 3), (True, 1)])
def test_backlog_is_ingested_in_batches_without_splitting_exports(
    spark, warehouse, tmp_path, awkward_dir, in_parts, loads
):
    landing_dir = tmp_path / "landing"
    keys = ["raw-data/a.csv", "raw-data/b.csv", "a.tmp"]
    lines = [HEADER, LINE, LINE]
    if in_parts:
        rows = ((key, *line) for key in keys for line in enumerate(lines, 1))
        restore_exports(
            literal_frame(
                spark, rows, "object_key string, line_no int, line_text string"
            ),
            str(landing_dir),
            3,
        )
    else:
        for key in keys:
            write_landing_file(landing_dir, key, lines)
    tables = Tables(spark, awkward_dir)
    take_in_exports(
        str(landing_dir), warehouse, Rates(tables.rates), tables.options, batch_bytes=1
    )
    assert warehouse.load_count("intake-") == loads
    assert [
        row[:3] for row in collect_sorted_rows(summarize_loaded_exports(warehouse))
    ] == [(key, 2, 2) for key in keys[:2]]


@pytest.mark.parametrize(
    "name", ["csv_read_by_header", "csv_star_load", "daily_file_intake"]
)
def test_jobs_handle_object_keys_over_1000_bytes(spark, tmp_path, name):
    keys = [f"raw-data/{'é' * 500}.csv", f"drafts/{'x' * 1000}.tmp"]
    lines = [
        (key, line_no, text)
        for key in keys
        for line_no, text in enumerate([HEADER, LINE], 1)
    ]
    data_dir = write_tables(
        tmp_path, **make_edge_case_tables() | {"export_lines": lines}
    )
    assert_same_rows(
        JOBS[name](spark, data_dir).toArrow(),
        query_expected_table(data_dir, build_definition_sql(name)),
    )


def test_csv_parsing_follows_rfc_4180_for_all_short_lines(spark):
    field_pattern = r'"(?:[^"]|"")*"|[^,"]*'
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('é,"', repeat=length)
    ]
    expected = {
        text: next(csv.reader([text]))
        for text in lines
        if re.fullmatch(f"({field_pattern})(,({field_pattern}))*", text)
    }
    parsed_df = literal_frame(spark, zip(lines), "line string").select(
        "line", parse_csv_line(F.col("line"))
    )
    assert dict(collect_sorted_rows(parsed_df)) == dict.fromkeys(lines) | expected
