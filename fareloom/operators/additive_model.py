"""Linear and logistic regression fitted on training data pre-aggregated in a single scan.

Rows with the same category values are aggregated into one weighted cell. MLlib then iterates over
the cells, so its cost depends on category cardinality rather than row count, and every row
contributes. Prediction uses only lookups and additions, so scoring builds no feature vectors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    lit,
    zeroifnull,
)

from fareloom.functions.columns import stack
from fareloom.operators.joins import broadcast_if_small
from fareloom.workspace import cached, materialize

MAX_CATEGORIES = 2**31 - 1
CELLS_PER_TASK = 10_000


@dataclass(frozen=True)
class FittedModel:
    """Fitted coefficients: ``effects`` keyed by ``<category>=<value>``, ``slopes`` by column."""

    intercept: float
    categories: Sequence[str] = ()
    effects: Mapping[str, float] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)
    logistic: bool = False

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column: the expected label, or a probability if logistic."""
        effect_data = {
            "_term": list(self.effects),
            "_effect": list(self.effects.values()),
        }
        table = pa.table(
            effect_data, pa.schema({"_term": "string", "_effect": "double"})
        )
        effects_df = broadcast_if_small(df.sparkSession.createDataFrame(table))

        linear_terms = (col(name) * slope for name, slope in self.slopes.items())
        scored_df = df.withColumn("_sum", sum(linear_terms, lit(self.intercept)))
        for category in self.categories:
            scored_df = (
                scored_df.join(
                    effects_df, _category_term(category) == col("_term"), "left"
                )
                .withColumn("_sum", col("_sum") + zeroifnull("_effect"))
                .drop("_term", "_effect")
            )
        prediction = 1 / (1 + exp(-col("_sum"))) if self.logistic else col("_sum")
        return scored_df.withColumn("prediction", prediction).drop("_sum")


@dataclass(frozen=True)
class AdditiveModel:
    """Models ``label`` with one effect per category value and one slope per numeric feature.

    The numeric features in ``numbers`` are averaged within each cell, so each should be paired with
    a category that bins it. Every value seen in training gets an effect, regardless of cardinality.
    ``penalty`` is the L2 regularization strength, which shrinks rare values' effects toward zero.
    """

    label: str
    categories: Sequence[str]
    numbers: Sequence[str]
    penalty: float
    logistic: bool = False

    def fit(self, df: DataFrame, default: float) -> FittedModel:
        """Fit the model to ``df``. If ``df`` is empty, the model always predicts ``default``."""
        means = (avg(name).alias(name) for name in (self.label, *self.numbers))
        cells_df = materialize(
            df.groupBy(*self.categories).agg(count("*").alias("_rows"), *means)
        )
        cell_count, row_count, min_label, max_label = cells_df.agg(
            count("*"), F.sum("_rows"), F.min(self.label), F.max(self.label)
        ).first()
        if min_label == max_label:
            return FittedModel(default if min_label is None else min_label)

        cells_df = cells_df.repartition(
            cell_count // CELLS_PER_TASK + 1, *self.categories
        )
        cells_df = cells_df.withColumn(
            "_terms", array(*map(_category_term, self.categories))
        )
        encoder = CountVectorizer(
            inputCol="_terms", outputCol="_flags", vocabSize=MAX_CATEGORIES
        )
        encoder_model = encoder.fit(cells_df)
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "_flags"], outputCol="features"
        )
        encoded_df = assembler.transform(encoder_model.transform(cells_df))
        if self.logistic:
            encoded_df = encoded_df.select("features", self._both_outcomes())
        with cached(encoded_df.select("features", self.label, "_rows")) as train_df:
            model = self._regression(row_count).fit(train_df)

        feature_names = [*self.numbers, *encoder_model.vocabulary]
        effects = dict(
            zip(feature_names, model.coefficients.toArray().tolist(), strict=True)
        )
        slopes = {name: effects.pop(name) for name in self.numbers}
        return FittedModel(
            model.intercept, self.categories, effects, slopes, self.logistic
        )

    def _both_outcomes(self) -> Column:
        """Expand each cell into a positive and a negative row, weighted by their class counts."""
        row_count = col("_rows")
        positive_rate = col(self.label)
        return stack(
            {self.label: lit(1.0), "_rows": row_count * positive_rate},
            {self.label: lit(0.0), "_rows": row_count * (1 - positive_rate)},
        )

    def _regression(self, row_count: int) -> LogisticRegression | LinearRegression:
        penalty_per_row = self.penalty / row_count
        params = {
            "labelCol": self.label,
            "weightCol": "_rows",
            "regParam": penalty_per_row,
        }
        if self.logistic:
            return LogisticRegression(standardization=False, tol=1e-5, **params)
        # MLlib solves the normal equations for small feature counts and uses L-BFGS otherwise.
        return LinearRegression(solver="auto", standardization=False, **params)


def _category_term(category: str) -> Column:
    return concat_ws("=", lit(category), col(category).cast("string"))
