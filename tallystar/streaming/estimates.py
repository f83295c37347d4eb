"""Streaming pay estimates for eligible respondents with missing or invalid pay."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.numbers import parse_years
from tallystar.plans.models.ridge import (
    CATEGORICAL_COLUMNS,
    LinearModel,
    train_pay_model,
)
from tallystar.questionnaire import LANGUAGES, ROW_KEY, VERSION_ORDER
from tallystar.runtime import materialize
from tallystar.sources.tables import Tables
from tallystar.sources.warehouse import LoadTransaction, Warehouse
from tallystar.star.cleaning import (
    VALIDATION_COLUMNS,
    Rates,
    is_eligible,
    with_validation_result,
)
from tallystar.star.stored import StarSchema
from tallystar.streaming.runner import (
    process_available_batches,
    deduplicate_stream,
    replay,
)

ESTIMATE_TABLE = "PayEstimate"

_ESTIMATE_SCHEMA = (
    "delivery_id bigint, line_no int, response_id bigint, predicted_log_pay double"
)


def estimate_missing_pay(
    stream: DataFrame, warehouse: Warehouse, rates: Rates, model: LinearModel
) -> None:
    """Append an estimate for each distinct row that is eligible but fails pay validation.

    Estimates are written to a separate table so that reports cannot mistake them for reported pay.
    """
    encoding = model.encoding
    list_cols = [question.column for question in encoding.catalog.questions]
    rejected_df = with_validation_result(stream.filter(is_eligible()), rates).filter(
        "NOT accepted"
    )
    input_df = rejected_df.select(
        *ROW_KEY,
        *encoding.labels,
        *(parse_years(c).alias(c) for c in encoding.numbers),
        *list_cols,
    )

    def write_batch(txn: LoadTransaction, batch: DataFrame) -> None:
        features_df = encoding.catalog.with_row_choices(materialize(batch))
        txn.write(
            ESTIMATE_TABLE, model.score(features_df, *VERSION_ORDER, "response_id")
        )

    process_available_batches(
        deduplicate_stream(input_df), warehouse, "estimates", write_batch
    )


def stream_pay_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload the linear pay model, then score the response stream and return the estimates."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output)
    train_pay_model(StarSchema.read(spark, data_dir), warehouse)
    model = LinearModel.load(warehouse)
    if model:
        columns = dict.fromkeys(
            (*VALIDATION_COLUMNS, *CATEGORICAL_COLUMNS, "years_code", LANGUAGES.column)
        )
        run_stream = partial(
            estimate_missing_pay,
            warehouse=warehouse,
            rates=Rates(tables.rates),
            model=model,
        )
        replay(tables.responses.select(*columns), run_stream)
    return warehouse.read(ESTIMATE_TABLE, _ESTIMATE_SCHEMA)
