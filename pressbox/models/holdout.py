"""Train on the earlier seasons, save the model, and score the latest season with the saved copy."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit
from pyspark.sql.types import BooleanType

from pressbox.functions.values import sum_or_zero
from pressbox.runtime import create_small_df
from pressbox.sources.scratch import materialize
from pressbox.sources.seasons import collect_seasons
from pressbox.sources.tables import UNPARTITIONED, Lake

log = logging.getLogger(__name__)

# A small L2 penalty keeps the coefficients finite when features are collinear or perfectly separate the classes.
REGULARIZATION = 1e-4
METRICS_SCHEMA = "season int, training_rows bigint, held_out_rows bigint, mean_squared_error double, baseline_error double"

FittedModel = LogisticRegressionModel | LinearRegressionModel


@dataclass(frozen=True)
class SeasonModel:
    """A linear model: logistic regression for a boolean label, least squares regression otherwise.

    Attributes:
        name: Used in the model path, ``<lake>/models/<name>``, and the holdout metrics table, ``<lake>/metrics/<name>``.
        label: The column to predict.
        features: The model's input expressions. None of them may evaluate to null.
        output: The name of the prediction column.
        untrained: The fallback prediction when there is no earlier season to train on.
        target: An optional training target to use instead of the label, such as the label with outliers clipped.
    """

    name: str
    label: str
    features: Sequence[Column]
    output: str
    untrained: Column
    target: Column | None = None

    def score_latest_season(self, lake: Lake, examples: DataFrame) -> DataFrame:
        """Return the latest season's examples with predictions from a model trained only on earlier seasons."""
        weighted_examples = materialize(self._count_cases(examples))
        seasons = collect_seasons(weighted_examples)
        is_latest_season = col("season").isin(seasons[-1:])
        train_df = weighted_examples.where(~is_latest_season)
        holdout_df = weighted_examples.where(is_latest_season)
        if len(seasons) < 2:
            self._report(lake, train_df, holdout_df)
            return examples.where(is_latest_season).withColumn(
                self.output, self.untrained
            )

        model = self._train(
            lake,
            train_df,
            isinstance(examples.schema[self.label].dataType, BooleanType),
        )
        self._report(
            lake, train_df, self._predict(model, holdout_df, self._inputs.keys())
        )
        return self.score(model, examples.where(is_latest_season))

    def score(self, model: FittedModel, examples: DataFrame) -> DataFrame:
        """Add a saved model's predictions to any examples, such as those from a season in progress."""
        return self._predict(model, examples, self._inputs.values())

    @property
    def _inputs(self) -> dict[str, Column]:
        return {
            f"input_{index}": feature.cast("double")
            for index, feature in enumerate(self.features)
        }

    def _count_cases(self, examples: DataFrame) -> DataFrame:
        """Aggregate each season's examples with identical model columns into one row, with their count as ``weight``.

        The weighted fit is equivalent to fitting on all examples. With low-cardinality features, the number
        of rows that the solver caches and iterates over no longer grows with the input.
        """
        label = col(self.label).cast("double")
        target = label if self.target is None else self.target
        model_columns = {
            **self._inputs,
            "label": label,
            "target": target,
            self.output: self.untrained,
        }
        projected = examples.select(
            "season", *(column.alias(name) for name, column in model_columns.items())
        )
        return projected.groupBy(projected.columns).agg(count("*").alias("weight"))

    def _train(
        self, lake: Lake, train_df: DataFrame, is_classification: bool
    ) -> FittedModel:
        common_params = {
            "labelCol": "target",
            "weightCol": "weight",
            "regParam": REGULARIZATION,
        }
        if is_classification:
            estimator = LogisticRegression(family="binomial", tol=1e-4, **common_params)
        else:
            estimator = LinearRegression(solver="normal", **common_params)
        model = estimator.fit(_with_features(train_df, self._inputs.keys()))
        path = lake.path("models", self.name)
        model.write().overwrite().save(path)
        return type(model).load(path)

    def _predict(
        self, model: FittedModel, df: DataFrame, feature_cols: Iterable[Column | str]
    ) -> DataFrame:
        is_classification = isinstance(model, LogisticRegressionModel)
        prediction = (
            vector_to_array(col("probability"))[1]
            if is_classification
            else col("prediction")
        )
        return model.transform(_with_features(df, feature_cols)).select(
            *df.drop(self.output).columns, prediction.alias(self.output)
        )

    def _report(self, lake: Lake, train_df: DataFrame, holdout_df: DataFrame) -> None:
        """Log and store the holdout MSE, along with that of a baseline that always predicts the training mean."""
        label = col("label")
        training_rows, training_mean = train_df.agg(
            sum_or_zero("weight"), _weighted_mean(label)
        ).first()
        mse_exprs = (
            _weighted_mean((prediction - label) ** 2)
            for prediction in (col(self.output), lit(training_mean))
        )
        metrics = holdout_df.agg(
            F.max("season"), lit(training_rows), sum_or_zero("weight"), *mse_exprs
        ).first()
        log.info(
            "%s: season %s, trained on %s rows, scored %s, mean squared error %s against %s for the training mean",
            self.name,
            *metrics,
        )
        metrics_df = create_small_df(lake.spark, [metrics], METRICS_SCHEMA)
        lake.table("metrics", self.name, UNPARTITIONED).write(
            metrics_df, "append", loaded_at="trained_at"
        )


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("weight") * value) / F.sum("weight")


def _with_features(df: DataFrame, feature_cols: Iterable[Column | str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*feature_cols)))
