"""Build training examples from respondents and encode them as numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.cells import label
from tallystar.operators.batches import flatten_lists
from tallystar.operators.frames import (
    literal_frame,
    repartition_and_materialize,
    stack_columns,
)
from tallystar.operators.joins import broadcast_if_small, fits_broadcast
from tallystar.operators.least_squares import FeatureRows
from tallystar.operators.ordering import with_row_number
from tallystar.questionnaire import COUNT_COLUMNS, LANGUAGES, LIST_QUESTIONS
from tallystar.runtime import materialize
from tallystar.star.catalog import NumberedCatalog, number_options
from tallystar.star.stored import StarSchema, get_paid_respondents

NUM_FOLDS = 5

# All stored answers usable as pay predictors. The reported amount and currency are excluded to avoid target leakage.
ALL_CATEGORICAL_COLUMNS = (
    "age",
    "employment",
    "remote_work",
    "ed_level",
    "years_code_pro",
    "dev_type",
    "org_size",
    "country",
    "ai_select",
    "ai_sent",
    "ai_acc",
    "ai_complex",
    "ai_threat",
    "ic_or_pm",
    "industry",
)
ALL_NUMERIC_COLUMNS = ("years_code", "work_exp", *COUNT_COLUMNS)


def fold() -> Column:
    """Return a respondent's cross-validation fold. It depends only on the ID, so it is stable across runs."""
    return F.expr(f"int(pmod(response_id, {NUM_FOLDS}))")


def is_test() -> Column:
    """Return whether a respondent is in the test set (fold 0)."""
    return fold() == 0


def build_pay_examples(
    star: StarSchema, catalog: NumberedCatalog, *columns: str
) -> DataFrame:
    """Materialize paid respondents with the given columns, ``choices``, ``log_pay`` and ``is_test``."""
    examples = star.with_choices(
        catalog, get_paid_respondents(star.fact, *columns), keep_all=True
    )
    examples = examples.withColumns(
        {"log_pay": F.log("pay"), "is_test": is_test()}
    ).drop("pay")
    return repartition_and_materialize(examples, "response_id")


@dataclass(frozen=True)
class BatchEncoder:
    """Converts an Arrow batch from :meth:`FeatureEncoding.inputs` to feature matrix rows on an executor."""

    numbers: tuple[str, ...]
    width: int

    def __call__(self, batch: pa.RecordBatch) -> FeatureRows:
        dense = []
        for name in self.numbers:
            values = batch[name].fill_null(-1).to_numpy()
            dense += [np.log1p(np.maximum(values, 0)), values < 0]
        return FeatureRows(
            *flatten_lists(batch["places"]), np.column_stack(dense), self.width
        )


class FeatureEncoding:
    """A model's feature encoding, backed by a table ``features (place, kind, source, value, option_id)`` of any size.

    ``place`` is the feature index. A categorical column (kind ``label``) is one-hot encoded, and an ``option`` gets
    one indicator. A numeric column (kind ``number``) yields ``ln(1 + x)`` and a missing-value indicator; null or
    negative values count as missing and are imputed with 0. The features of each source column or bridge are
    contiguous: ``sources`` lists the sources in order, and ``sizes`` holds their feature counts.
    """

    def __init__(self, features: DataFrame):
        self.features = features.select("place", "kind", "source", "value", "option_id")
        groups = features.groupBy("kind", "source").agg(
            F.min("place").alias("first"), F.count("*").alias("size")
        )
        groups = sorted(groups.collect(), key=lambda group: group.first)
        self.sources = [group.source for group in groups]
        self.sizes = [group.size for group in groups]
        self.labels, self.numbers = (
            tuple(g.source for g in groups if g.kind == kind)
            for kind in ("label", "number")
        )
        self.width = sum(self.sizes)
        self.rows = BatchEncoder(self.numbers, self.width)
        options = features.filter("kind = 'option'").selectExpr(
            "source AS bridge", "option_id", "value AS option_name"
        )
        # Training-time snapshot of the catalog. Choices must be packed with it, even if options were added later.
        questions = [
            question for question in LIST_QUESTIONS if question.bridge in self.sources
        ]
        self.catalog = number_options(options, questions or [LANGUAGES])

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        categorical_cols: Sequence[str],
        numeric_cols: Sequence[str],
        catalog: NumberedCatalog,
    ) -> FeatureEncoding:
        """Fit the encoding on all distinct categorical values, with no cardinality limit."""
        categories = stack_columns(
            examples.select(*map(label, categorical_cols)),
            [],
            categorical_cols,
            "source",
            "value",
        ).distinct()
        numeric_rows = (
            (name, feature)
            for name in numeric_cols
            for feature in ("ln(1 + x)", "unknown")
        )
        numeric_features = literal_frame(
            examples.sparkSession, numeric_rows, "source string, value string"
        )
        features = (
            categories.selectExpr(
                "0 AS section", "'label' AS kind", "*", "bigint(NULL) AS option_id"
            )
            .union(
                catalog.table.selectExpr(
                    "1", "'option'", "bridge", "option_name", "option_id"
                )
            )
            .union(numeric_features.selectExpr("2", "'number'", "*", "NULL"))
        )
        indexed = with_row_number(
            materialize(features),
            [],
            ["section", "source", "option_id", "value"],
            "place",
        )
        return cls(materialize(indexed.withColumn("place", F.expr("int(place - 1)"))))

    def inputs(self, examples: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and the input columns for ``rows``. Categories unseen in training set no indicator."""
        categories = self.features.filter("kind = 'label'")
        broadcast_hint = (
            F.broadcast if fits_broadcast(categories) else broadcast_if_small
        )
        option_offset = sum(self.sizes[: len(self.labels)])
        for name in self.labels:
            indices = categories.filter(F.col("source") == name).selectExpr(
                f"value AS {name}", f"place AS {name}_place"
            )
            examples = examples.withColumn(name, label(name)).join(
                broadcast_hint(indices), name, "left"
            )
        category_indices = F.array_compact(
            F.array(*(f"{name}_place" for name in self.labels)).cast("array<int>")
        )
        option_indices = F.transform(
            self.catalog.slot_array(), lambda slot: slot + option_offset
        )
        return examples.select(
            *keep_cols,
            *self.numbers,
            F.concat(category_indices, option_indices).alias("places"),
        )

    def with_figures(self, **arrays: np.ndarray | pa.Array) -> DataFrame:
        """Return the feature table with each array added as a column, joined on feature index."""
        table = pa.table({"place": np.arange(self.width, dtype=np.int32), **arrays})
        return self.features.join(
            self.features.sparkSession.createDataFrame(table), "place"
        )


def extract_feature_values(df: DataFrame, *columns: str) -> pa.Table:
    """Collect ``columns`` in feature index order. This is the inverse of :meth:`FeatureEncoding.with_figures`."""
    return df.select("place", *columns).toArrow().sort_by("place").select(columns)
