"""Per-group error metrics and prediction intervals for the linear pay model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import label
from tallystar.operators.frames import literal_frame, stack_columns
from tallystar.plans.models.encoding import fold
from tallystar.plans.models.ridge import (
    CATEGORICAL_COLUMNS,
    LinearModel,
    fit_pay_model,
    build_linear_examples,
)
from tallystar.star.stored import StarSchema

# This fold is excluded from training and testing; its residuals calibrate the prediction intervals.
CALIBRATION_FOLD = 1

_ERROR_SCHEMA = "question string, answer string, respondents bigint, bias double, mean_error double, rmse double"
_INTERVAL_SCHEMA = "response_id bigint, pay double, predicted_pay double, low_pay double, high_pay double"


def compute_errors_by_answer(model: LinearModel, test_df: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of predicted log pay for each question and answer."""
    scored = model.score(
        test_df.withColumn("answers", F.struct(*map(label, CATEGORICAL_COLUMNS))),
        "answers",
        "log_pay",
    )
    errors = scored.selectExpr("answers.*", "predicted_log_pay - log_pay AS error")
    return (
        stack_columns(errors, ["error"], CATEGORICAL_COLUMNS, "question", "answer")
        .groupBy("question", "answer")
        .agg(
            F.count("*").alias("respondents"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mean_error"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def pay_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear model's test set bias and error by country, role and other groups."""
    examples, catalog = build_linear_examples(StarSchema.read(spark, data_dir))
    model = fit_pay_model(examples.filter("NOT is_test"), catalog)
    return (
        compute_errors_by_answer(model, examples.filter("is_test"))
        if model
        else literal_frame(spark, [], _ERROR_SCHEMA)
    )


def predict_intervals(
    model: LinearModel,
    calibration_df: DataFrame,
    examples: DataFrame,
    coverage: float = 0.8,
) -> DataFrame:
    """Return each example's actual and predicted pay in USD, and a prediction interval with the given ``coverage``.

    Uses split conformal prediction, which is distribution-free: the bounds come from residual quantiles on
    ``calibration_df``, which must be held out from training. The bounds are null if it is empty.
    """
    residual = F.expr("log_pay - predicted_log_pay")
    levels = {"low_pay": (1 - coverage) / 2, "high_pay": (1 + coverage) / 2}
    quantiles = (
        F.percentile_approx(residual, level).alias(bound)
        for bound, level in levels.items()
    )
    offsets = model.score(calibration_df, "log_pay").agg(*quantiles).first()
    return model.score(examples, "response_id", "log_pay").select(
        "response_id",
        F.exp("log_pay").alias("pay"),
        F.exp("predicted_log_pay").alias("predicted_pay"),
        *(
            F.exp(F.col("predicted_log_pay") + offsets[bound]).alias(bound)
            for bound in levels
        ),
    )


def pay_prediction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80% prediction interval for each test respondent's pay, as a pay calculator would show."""
    examples, catalog = build_linear_examples(StarSchema.read(spark, data_dir))
    is_calibration = fold() == CALIBRATION_FOLD
    model = fit_pay_model(examples.filter(~F.col("is_test") & ~is_calibration), catalog)
    if model is None:
        return literal_frame(spark, [], _INTERVAL_SCHEMA)
    return predict_intervals(
        model, examples.filter(is_calibration), examples.filter("is_test")
    )
