"""Test streaming jobs with duplicate, corrected and stale rows, restarts and replayed micro-batches."""

from functools import partial
from itertools import accumulate
from pathlib import Path

import pytest

from tallystar.definitions import build_definition_sql
from tallystar.operators.frames import literal_frame
from tallystar.questionnaire import BRIDGES, ROW_KEY
from tallystar.sources.landing import read_inbox_stream
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import open_catalog
from tallystar.star.cleaning import Rates
from tallystar.streaming.bridges import append_unseen_links
from tallystar.streaming.current_state import (
    CurrentStateTable,
    read_option_pay,
    open_latest_responses_table,
    track_latest,
    track_option_pay,
)
from tallystar.streaming.estimates import stream_pay_estimates
from tallystar.streaming.monitors import (
    read_funnel,
    read_alerts,
    stream_new_item_alerts,
    track_funnel,
    watch_new_items,
)
from tests.awkward import START, make_response, write_tables
from tests.brute_force import query_items, load_ridge_examples, fit_predict_ridge
from tests.support import query_expected_table, collect_sorted_rows, settings


class MicroBatchRunner:
    """Runs a job once per input file. Each run after the first replays the previous batch to simulate crash recovery."""

    def __init__(self, warehouse: Warehouse, base_dir: Path):
        self._warehouse = warehouse
        self._inbox = base_dir / "inbox"

    def run(self, job, *batches: list[dict]) -> None:
        spark = self._warehouse.spark
        for batch_id, rows in enumerate(batches):
            (self._inbox / str(batch_id)).mkdir(parents=True)
            schema = Tables(
                spark, write_tables(self._inbox / str(batch_id), survey_responses=rows)
            ).responses.schema
            for filename in (f"{batch_id - 1}", f".{batch_id - 1}.crc"):
                for commit_file in Path(self._warehouse.root).glob(
                    f"_progress/*/commits/{filename}"
                ):
                    commit_file.unlink()
            job(
                spark.readStream.schema(schema).parquet(
                    f"{self._inbox}/*/survey_responses.parquet"
                ),
                self._warehouse,
            )


@pytest.fixture
def feed(warehouse, tmp_path) -> MicroBatchRunner:
    return MicroBatchRunner(warehouse, tmp_path)


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


INITIAL_RESPONSE = make_response(1, 5, language_worked="Go;Rust")
WITHDRAWN_RESPONSE = make_response(2, 5, language_worked="Go")
BATCHES = (
    [INITIAL_RESPONSE, WITHDRAWN_RESPONSE],
    [
        INITIAL_RESPONSE,
        make_response(1, 7, language_worked="Go;Café", comp_total="60000"),
        make_response(2, 7, comp_total="NA"),
    ],
    [
        make_response(1, 6, language_worked="Rust"),
        make_response(2, 6),
        make_response(3, 6, language_worked="Go", comp_total="10"),
    ],
)


def test_links_stay_deduplicated_when_options_are_added_between_runs(
    spark, feed, warehouse, tables
):
    option_ids_per_run = [
        (5, 63),
        (-(2**63), -1, 0, 5, 64, 69, 2**63 - 1),
        (-1, 4, 63, 64),
    ]
    schema = "dimension string, option_id bigint, option_name string"
    cumulative_ids = accumulate(map(set, option_ids_per_run), set.union)
    option_dfs = (
        literal_frame(
            spark,
            [("DevWorkflow", option_id, str(option_id)) for option_id in ids],
            schema,
        )
        for ids in cumulative_ids
    )

    def run_job(stream_df, warehouse):
        append_unseen_links(
            stream_df, warehouse, Rates(tables.rates), open_catalog(next(option_dfs))
        )

    answers = (";".join(map(str, ids)) for ids in option_ids_per_run)
    feed.run(
        run_job,
        *(
            [make_response(1, i, ai_tool_using=answer, ai_tool_not_interested=answer)]
            for i, answer in enumerate(answers)
        ),
    )
    bridges = ("RespondentAIDevWorkflowNotInterested", "RespondentAIDevWorkflowUsing")
    expected = sorted(
        {
            (bridge, 1, option_id)
            for bridge in bridges
            for ids in option_ids_per_run
            for option_id in ids
        }
    )
    assert collect_sorted_rows(warehouse.read(BRIDGES)) == expected


def test_append_unseen_links_does_not_read_existing_links(
    feed, warehouse, tables, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delattr(Warehouse, "read")
        job = partial(
            append_unseen_links,
            rates=Rates(tables.rates),
            catalog=open_catalog(tables.options),
        )
        feed.run(job, *BATCHES[:2])
    assert warehouse.read(BRIDGES).count() == 4


def test_current_state_key_lookup_skips_most_stored_rows(spark, warehouse):
    table = CurrentStateTable(
        warehouse, "T", "response_id bigint, delivery_id bigint, line_no int"
    )
    for start in range(0, 5000, 1000):
        with warehouse.load() as load:
            table.update(
                load,
                spark.range(start, start + 1000)
                .selectExpr("id", "1L", "1")
                .toDF(*ROW_KEY),
            )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = table.read(
            literal_frame(spark, [(7,), (4321,)], "response_id bigint")
        )
        assert sorted(row.response_id for row in result_df.collect()) == [7, 4321]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "Scan parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() <= 2000
    )


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, warehouse, tables, tmp_path
):
    tables.responses.repartition(3).write.parquet(str(tmp_path / "inbox"))
    track_latest(
        read_inbox_stream(spark, str(tmp_path / "inbox"), batch_bytes=1),
        warehouse,
        Rates(tables.rates),
    )
    assert warehouse.load_count("latest-") == 3
    assert (
        open_latest_responses_table(warehouse).read().count()
        == tables.responses.select("response_id").distinct().count()
    )


def test_corrections_retract_previous_values_from_aggregates(feed, warehouse, tables):
    feed.run(
        partial(
            track_option_pay,
            rates=Rates(tables.rates),
            catalog=open_catalog(tables.options),
        ),
        *BATCHES,
    )
    assert collect_sorted_rows(read_option_pay(warehouse).drop("bridge")) == [
        (1, 2, 30005.0),
        (7, 1, 60000.0),
    ]


def test_funnel_deduplicates_redelivered_rows(feed, warehouse, tables):
    feed.run(partial(track_funnel, rates=Rates(tables.rates)), *BATCHES, BATCHES[1])
    assert collect_sorted_rows(read_funnel(warehouse)) == [
        (START.date(), 7, 6, 6, 0, 260010 / 6)
    ]


def test_alert_fires_once_on_fifth_distinct_response(feed, warehouse, tables):
    def make_new_item_responses(
        *response_ids: int, column: str = "ai_tool_using"
    ) -> list[dict]:
        return [
            make_response(response_id, **{column: "Novel;Novel;Go"})
            for response_id in response_ids
        ]

    batches = (
        make_new_item_responses(1, 2, 3),
        make_new_item_responses(1, 2, 3, 4),
        make_new_item_responses(4, 5, column="ai_tool_interested"),
        make_new_item_responses(*range(20)),
    )
    feed.run(partial(watch_new_items, options=tables.options), *batches)
    assert collect_sorted_rows(read_alerts(warehouse)) == [("DevWorkflow", "Novel", 5)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_alerts_match_unknown_items_with_at_least_five_responses(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT dimension, item, count(DISTINCT response_id) AS n FROM items
                WHERE option_id IS NULL GROUP BY ALL HAVING n >= 5"""
    alerts = collect_sorted_rows(stream_new_item_alerts(spark, data_dir))
    for alert, expected in zip(alerts, query_items(data_dir, sql), strict=True):
        assert alert[:2] == expected[:2] and 5 <= alert[2] <= expected[2]


def test_streaming_pay_estimates_match_ridge_predictions(spark, awkward_dir):
    sql = f"""WITH source_rows AS (SELECT DISTINCT * FROM survey_responses)
              SELECT *, array(SELECT option_id FROM answer_options WHERE dimension = 'ProgrammingLanguage'
                              AND option_name IN [trim(x, ' ') FOR x IN string_split(language_worked, ';')]
                        ) AS languages
              FROM ({build_definition_sql("typed_rows")})
              WHERE reason IN ('no_pay', 'bad_amount', 'no_rate', 'over_bound') ORDER BY delivery_id, line_no"""
    missing_pay_pdf = query_expected_table(awkward_dir, sql).to_pandas()
    estimates = collect_sorted_rows(stream_pay_estimates(spark, awkward_dir))
    assert [list(row[:3]) for row in estimates] == missing_pay_pdf[
        ["delivery_id", "line_no", "response_id"]
    ].values.tolist()
    train_pdf = load_ridge_examples(awkward_dir).query("response_id % 5 != 0")
    assert [row[3] for row in estimates] == pytest.approx(
        fit_predict_ridge(train_pdf, missing_pay_pdf, 1.0)
    )


def test_compaction_retains_only_current_rows(spark, warehouse):
    schema = "response_id bigint, delivery_id bigint, line_no int"
    table = CurrentStateTable(warehouse, "T", schema, compact_after=2)
    for rows in ([(1, 5, 1), (2, 5, 2)], [(1, 6, 1)], [(2, 4, 1), (3, 4, 2)]):
        with warehouse.load() as load:
            table.update(load, literal_frame(spark, rows, schema))
    assert (
        collect_sorted_rows(warehouse.read("T"))
        == collect_sorted_rows(table.read())
        == [(1, 6, 1), (2, 5, 2), (3, 4, 2)]
    )
