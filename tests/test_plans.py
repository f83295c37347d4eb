"""Test the physical plans of the queries that are most performance-critical at scale."""

import re

import pytest

from tallystar.jobs import JOBS
from tallystar.plans.reports.mart import flatten
from tallystar.sources.exports import parse_lines
from tallystar.sources.tables import Tables
from tallystar.star.catalog import open_catalog
from tallystar.star.cleaning import Rates, blank_rejected, get_latest_responses
from tallystar.star.stored import StarSchema, get_paid_respondents
from tests.support import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_respondent_choices_join_shuffles_each_side_once(spark, small_dir, plan_of):
    star = StarSchema.read(spark, small_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            star.with_choices(
                open_catalog(star.options), get_paid_respondents(star.fact)
            )
        )
    assert steps(plan).count("Exchange") == 2 and "country" not in plan


def test_latest_responses_applies_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    operators = steps(
        plan_of(get_latest_responses(Tables(spark, small_dir).responses, "country"))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_integrity_audit_scans_bridges_once(spark, small_dir, plan_of):
    assert (
        plan_of(JOBS["star_integrity_audit"](spark, small_dir)).count(
            "stored_bridges.parquet"
        )
        == 1
    )


def test_mart_plan_has_no_python_udfs(spark, small_dir, plan_of):
    assert not re.search(
        "Python|Arrow", plan_of(flatten(StarSchema.read(spark, small_dir)))
    )


def test_parsing_codegen_stays_below_jit_method_size_limit(spark, small_dir, capsys):
    lines_df = Tables(spark, small_dir).export_lines.selectExpr(
        "*", "line_no AS width", "array(line_no) AS positions"
    )
    parsed_df = parse_lines(lines_df, "object_key")
    parsed_df.explain("codegen")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        blank_rejected(parsed_df, Rates(Tables(spark, small_dir).rates)).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
