"""Export numeric features of all paid respondents for external model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import literal_frame
from tallystar.operators.joins import lookup
from tallystar.plans.models.encoding import build_pay_examples
from tallystar.runtime import materialize
from tallystar.sources.warehouse import Warehouse
from tallystar.star.catalog import open_numbered_catalog
from tallystar.star.cleaning import YEAR_COLUMNS
from tallystar.star.stored import StarSchema

TRAINING_TABLE = "TrainingFeatures"
TEST_TABLE = "TestFeatures"
MEAN_TABLE = "TrainingMean"
COUNTRY_TABLE = "TrainingCountry"
FLAG_TABLE = "OptionFlag"


def export_features(
    star: StarSchema, warehouse: Warehouse, prior_weight: int = 10
) -> None:
    """Write the training and test features, the statistics used to compute them and the option flag positions.

    All statistics come from the training set only. ``country_level`` is a leave-one-out target encoding: the
    country's mean log pay, smoothed towards the global mean with a pseudocount of ``prior_weight``.
    """
    catalog = open_numbered_catalog(star.options)
    # Wrap the country in a struct to make the join key null-safe.
    examples = build_pay_examples(star, catalog, "country", *YEAR_COLUMNS).withColumn(
        "origin", F.struct("country")
    )
    train_df = examples.filter("NOT is_test")
    valid_years = {
        column: f"if({column} >= 0, double({column}), NULL)" for column in YEAR_COLUMNS
    }
    mean_inputs = {"log_pay": "log_pay", **valid_years}
    means = train_df.selectExpr(
        *(f"coalesce(avg({expr}), 0) AS {name}" for name, expr in mean_inputs.items())
    ).first()
    country_stats = materialize(
        train_df.groupBy("origin").agg(
            F.count("*").alias("respondents"), F.sum("log_pay").alias("total_log_pay")
        )
    )

    loo_sum = "coalesce(total_log_pay, 0) - if(is_test, 0, log_pay)"
    loo_count = "coalesce(respondents, 0) - if(is_test, 0, 1)"
    target_encoding = f"({loo_sum} + {prior_weight * means.log_pay!r}D) / ({loo_count} + {prior_weight})"
    features = lookup(
        examples, country_stats, ["origin"], salt_by="response_id", how="left"
    ).select(
        "response_id",
        "is_test",
        "log_pay",
        *(
            F.expr(f"coalesce({expr}, {means[name]!r}D) AS {name}_filled")
            for name, expr in valid_years.items()
        ),
        F.expr(target_encoding).alias("country_level"),
        catalog.digits().alias("option_flags"),
    )
    tables = {
        TRAINING_TABLE: features.filter("NOT is_test"),
        TEST_TABLE: features.filter("is_test"),
        MEAN_TABLE: literal_frame(
            warehouse.spark, means.asDict().items(), "column_name string, mean double"
        ),
        COUNTRY_TABLE: country_stats.select(
            "origin.country", "respondents", "total_log_pay"
        ),
        FLAG_TABLE: catalog.table.selectExpr(
            "slot + 1 AS position", "bridge", "option_id", "option_name"
        ),
    }
    with warehouse.load() as txn:
        txn.write_all(tables, "overwrite")


def pay_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the pay model's features and return the union of the training and test sets."""
    warehouse = Warehouse(spark, output)
    export_features(StarSchema.read(spark, data_dir), warehouse)
    return warehouse.read(TRAINING_TABLE).union(warehouse.read(TEST_TABLE))
