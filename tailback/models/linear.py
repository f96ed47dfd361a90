"""Linear models, fitted by Spark MLlib and scored as plain column expressions."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, exp, greatest, least, lit

from tailback.sources.folders import Location

# A small ridge penalty keeps the fit well defined when features are collinear or classes separable.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        Location(spark, path).create_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(**json.loads(Location(spark, path).read_text()))


def fit_regression(
    train_df: DataFrame, feature_cols: Sequence[str], target: Column
) -> LinearModel:
    """Fit a least-squares regression using normal equations aggregated across the cluster."""
    estimator = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    fitted = estimator.fit(_assemble_features(train_df, feature_cols, target))
    weights = fitted.coefficients.toArray().tolist()
    return LinearModel(fitted.intercept, dict(zip(feature_cols, weights)))


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, classes: Sequence
) -> dict[object, Column]:
    """Fit a logistic regression on the labelled rows and return a probability column per class.

    A class without examples gets probability 0. With no examples at all, the first class gets 1.
    """
    labelled_df = train_df.where(label.isNotNull())
    distinct_labels = {row[0] for row in labelled_df.select(label).distinct().collect()}
    observed_classes = [
        class_label for class_label in classes if class_label in distinct_labels
    ] or [classes[0]]
    models = [LinearModel()]
    if len(observed_classes) > 1:
        label_index = array_position(lit(observed_classes), label) - 1
        estimator = LogisticRegression(
            family="multinomial", regParam=_RIDGE_PENALTY, tol=1e-4
        )
        fitted = estimator.fit(
            _assemble_features(labelled_df, feature_cols, label_index)
        )
        class_params = zip(
            fitted.interceptVector.toArray().tolist(),
            fitted.coefficientMatrix.toArray(),
        )
        models = [
            LinearModel(intercept, dict(zip(feature_cols, weights.tolist())))
            for intercept, weights in class_params
        ]

    logits = dict(zip(observed_classes, (model.score() for model in models)))
    default_probabilities = {class_label: lit(0.0) for class_label in classes}
    return default_probabilities | {
        class_label: 1
        / sum(exp(other_logit - logit) for other_logit in logits.values())
        for class_label, logit in logits.items()
    }


def clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(float(lower))), lit(float(upper)))


def _assemble_features(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    return assembled.select("features", label.cast("double").alias("label"))
