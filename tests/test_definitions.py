"""Tests that every job with an exact result matches its SQL definition on typical, edge-case and empty tables."""

import pytest

from tallystar.definitions import build_definition_sql, has_definition
from tallystar.jobs import JOBS
from tests.support import assert_same_rows, query_expected_table

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_definition(name)]


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_job_matches_its_definition(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        JOBS[name](spark, data_dir).toArrow(),
        query_expected_table(data_dir, build_definition_sql(name)),
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_definition_returns_rows_for_edge_case_tables(awkward_dir, name):
    assert query_expected_table(awkward_dir, build_definition_sql(name)).num_rows > 0


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_DEFINITIONS]
)
def test_approximate_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
