"""Test warehouse writes: save modes, atomic loads, snapshot isolation and validation."""

import pytest
from pyspark.errors import PySparkException

from tallystar.operators.frames import literal_frame
from tallystar.sources.warehouse import SAVE_MODES, TableNotFoundError
from tests.support import collect_sorted_rows


def create_survey_year_df(spark, *rows):
    return literal_frame(spark, rows, "survey_year int, name string")


def test_every_save_mode_creates_missing_table(spark, warehouse):
    for mode in SAVE_MODES:
        assert collect_sorted_rows(
            warehouse.write(
                mode, create_survey_year_df(spark, (1, "a")), mode, "survey_year"
            )
        ) == [(1, "a")]


def test_partitions_can_be_replaced_repeatedly(spark, warehouse):
    warehouse.write(
        "T",
        create_survey_year_df(spark, (1, "a"), (2, "a"), (3, "a")),
        partition_by="survey_year",
    )
    warehouse.write(
        "T",
        create_survey_year_df(spark, (2, "b"), (4, "b")),
        "replace_partitions",
        "survey_year",
    )
    warehouse.write(
        "T", create_survey_year_df(spark), "replace_partitions", "survey_year"
    )
    stored_df = warehouse.write(
        "T",
        create_survey_year_df(spark, (3, "c"), (4, "c")),
        "replace_partitions",
        "survey_year",
    )
    assert collect_sorted_rows(stored_df) == [(1, "a"), (2, "b"), (3, "c"), (4, "c")]


def test_failed_load_leaves_existing_tables_unchanged(spark, warehouse):
    warehouse.write("T", create_survey_year_df(spark, (1, "old")))
    failing_df = spark.range(1).selectExpr(
        "int(id) AS survey_year", "string(raise_error('lost')) AS name"
    )
    with pytest.raises(PySparkException, match="lost"), warehouse.load(
        "second"
    ) as load:
        load.write("U", create_survey_year_df(spark, (2, "new")))
        load.write("T", failing_df, "overwrite")
    assert (warehouse.tables(), warehouse.has_load("second")) == (["T"], False)
    assert collect_sorted_rows(warehouse.read("T")) == [(1, "old")]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    before_df = warehouse.write("T", create_survey_year_df(spark, (1, "a")))
    after_df = warehouse.write(
        "T", before_df.selectExpr("survey_year + 1 AS survey_year", "name"), "overwrite"
    )
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [(1, "a")],
        [(2, "a")],
    )


def test_load_fails_to_commit_after_concurrent_write(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.load() as slow_load:
        slow_load.write("T", create_survey_year_df(spark, (1, "slow")))
        warehouse.write("T", create_survey_year_df(spark, (1, "fast")))
    assert collect_sorted_rows(warehouse.read("T")) == [(1, "fast")]


def test_invalid_writes_and_reads_raise_errors(spark, warehouse):
    df = warehouse.write("T", create_survey_year_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="differ in columns name:string"):
        warehouse.write("T", df.drop("name"))
    with pytest.raises(ValueError, match="is partitioned by None"):
        warehouse.write("T", df, partition_by="survey_year")
    with pytest.raises(ValueError, match="unknown save mode"):
        warehouse.write("T", df, "merge")
    with pytest.raises(TableNotFoundError):
        warehouse.read("U")
