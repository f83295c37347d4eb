"""Tests for the cleaning rules that turn a response into a fact row and bridge links, using handcrafted rows."""

import itertools
import math

import pytest

from tallystar.functions.cells import item_count
from tallystar.functions.numbers import parse_amount, parse_years
from tallystar.operators.frames import literal_frame
from tallystar.plans.loading.cleaning import get_rejected_rows
from tallystar.questionnaire import UNUSED_ANSWERS
from tallystar.sources.tables import Tables
from tallystar.star.catalog import open_catalog
from tallystar.star.cleaning import (
    Rates,
    filter_accepted,
    build_fact_rows,
    filter_qualified,
    require_answer_columns,
)
from tests.awkward import make_response, write_tables
from tests.support import collect_sorted_rows

FX_RATES = [("USD", 1.0), ("EUR", 0.92), ("JPY", 150.0), ("XZR", 0.0), ("OCT", 8.0)]
ANSWER_OPTIONS = [
    ("ProgrammingLanguage", 1, "Go"),
    ("ProgrammingLanguage", 2, "Python"),
    ("Database", 9, "Python"),
]

# Each case pairs overrides to the default response with the expected pay in USD or the rejection reason.
COMPENSATION_CASES = [
    ({}, 50000.0),
    (
        {
            "comp_total": "5e6",
            "currency": "JPY Japanese yen",
            "employment": "Employed, part-time",
        },
        33333.33,
    ),
    ({"comp_total": "85000.75", "currency": "EUR\tEuropean Euro"}, 92391.3),
    ({"comp_total": "1000000"}, 1000000.0),
    ({"comp_total": "-5.9"}, -5.0),
    ({"comp_total": "0"}, 0.0),
    ({"comp_total": " 7 "}, 7.0),
    ({"comp_total": "1.5E3"}, 1500.0),
    ({"comp_total": "1", "currency": "OCT"}, 0.13),
    ({"comp_total": "-1", "currency": "OCT"}, -0.13),
    ({"attention_check": "Oranges", "comp_total": None}, "attention_check"),
    ({"attention_check": None}, "attention_check"),
    ({"main_branch": "I am learning to code"}, "main_branch"),
    ({"employment": "Employed, full-time;Student, full-time"}, "employment"),
    ({"comp_total": "NA"}, "no_pay"),
    ({"comp_total": None}, "no_pay"),
    *(
        ({"comp_total": text}, "bad_amount")
        for text in ("1E5", "1e400", "1_000", "5.0d", "None", "")
    ),
    *(
        ({"currency": text}, "no_rate")
        for text in ("NA", "ABC Unknown", "   ", "", "XZR zero", "usd")
    ),
    ({"comp_total": "1000001"}, "over_bound"),
    ({"comp_total": "9" * 30}, "over_bound"),
]


def create_tables(spark, data_dir, rows) -> Tables:
    return Tables(
        spark,
        write_tables(
            data_dir,
            survey_responses=rows,
            fx_rates=FX_RATES,
            answer_options=ANSWER_OPTIONS,
        ),
    )


def test_each_row_is_accepted_or_rejected_with_first_failed_rule(spark, tmp_path):
    tables = create_tables(
        spark,
        tmp_path,
        [
            make_response(response_id, **overrides)
            for response_id, (overrides, _) in enumerate(COMPENSATION_CASES)
        ],
    )
    rates = Rates(tables.rates)
    accepted = collect_sorted_rows(
        filter_accepted(tables.responses, rates).select("response_id", "comp_total_usd")
    )
    rejected = collect_sorted_rows(
        get_rejected_rows(tables.responses, rates).select("response_id", "reason")
    )
    assert accepted + rejected == [
        (response_id, outcome)
        for response_id, (_, outcome) in enumerate(COMPENSATION_CASES)
    ]


def test_parse_years_truncates_to_integers(spark):
    cases = {
        "12.7": 12,
        "007": 7,
        "1e1": 10,
        "-1": -1,
        " 3 ": 3,
        "0.9999995": 1,
        "0.99999949999999999999": 0,
    }
    cases |= dict.fromkeys(["NA", "", "Less than 1 year", "5-9", "99999999999", None])
    input_df = literal_frame(spark, ([text] for text in cases), "text string")
    assert (
        dict(collect_sorted_rows(input_df.select("text", parse_years("text")))) == cases
    )


def test_numeric_parsing_matches_python_for_all_short_strings(spark):
    def parse_with_python(text: str) -> tuple[int | None, int | None]:
        try:
            amount = math.trunc(float(text))
            years = math.trunc(round(float(text), 6))
        except (ValueError, OverflowError):
            return None, None
        return None if "E" in text and "." not in text else amount, (
            years if abs(years) < 2**31 else None
        )

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("09.eE-+ d", repeat=length)
    ]
    parsed_df = literal_frame(spark, zip(texts), "text string").select(
        "text", parse_amount("text"), parse_years("text")
    )
    assert collect_sorted_rows(parsed_df) == [
        (text, *parse_with_python(text)) for text in sorted(texts)
    ]


def test_item_count_includes_duplicates_and_unknown_items(spark):
    cases = {" A ;;B;A;NA": 3, "Go;": 1, "\t": 1, " NA ": 0, "": 0, None: 0}
    input_df = literal_frame(spark, ([cell] for cell in cases), "cell string")
    assert (
        dict(collect_sorted_rows(input_df.select("cell", item_count("cell")))) == cases
    )


def test_items_match_exactly_and_only_in_their_own_dimension(spark, tmp_path):
    rows = [
        make_response(1, language_worked=" Python ;;Klingon;Python;go;Go\t"),
        make_response(2, database_worked="Go;Python"),
    ]
    tables = create_tables(spark, tmp_path, rows * 2)
    links_df = open_catalog(tables.options).links(tables.responses)
    assert collect_sorted_rows(links_df) == [
        ("RespondentDatabase", 2, 9),
        ("RespondentLanguage", 1, 2),
    ]


def test_unused_columns_are_optional(spark, tmp_path):
    tables = create_tables(spark, tmp_path, [make_response(1)])
    pruned_df = require_answer_columns(tables.responses.drop(*UNUSED_ANSWERS))
    assert (
        filter_qualified(pruned_df).columns
        == filter_qualified(tables.responses).columns
    )
    assert (
        len(build_fact_rows(filter_accepted(pruned_df, Rates(tables.rates))).first())
        == 31
    )


def test_error_lists_missing_required_columns(spark, tmp_path):
    responses_df = create_tables(spark, tmp_path, []).responses
    with pytest.raises(ValueError, match="absent from the responses: age, learn_code"):
        require_answer_columns(responses_df.drop("learn_code", "age"))
