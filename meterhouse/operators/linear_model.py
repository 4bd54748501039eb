"""Linear models with categorical features, fitted by MLlib on pre-aggregated rows."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.sources.scratch import checkpoint

HASHED_FEATURES = 2**15
SOLVER_SETTINGS = {
    "weightCol": "weight",
    "regParam": 1e-3,
    "maxIter": 1000,
    "tol": 1e-4,
}


@dataclass(frozen=True)
class Features:
    """Categorical and numeric features, as mappings from name to SQL expression.

    Categorical features are hashed, so null and unseen values need no special handling.
    """

    categories: Mapping[str, str]
    numbers: Mapping[str, str] = field(default_factory=dict)

    def computed(self, df: DataFrame) -> DataFrame:
        """Add one column per feature."""
        feature_exprs = {**self.categories, **self.numbers}
        return df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
        )

    def hashed(self, features_df: DataFrame) -> DataFrame:
        """Hash the computed feature columns into the sparse vector ``features``."""
        hasher = FeatureHasher(
            numFeatures=HASHED_FEATURES,
            inputCols=[*self.categories, *self.numbers],
            categoricalCols=list(self.categories),
            outputCol="features",
        )
        return hasher.transform(features_df)


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a coefficient per hashed feature.

    Only the fitted parameters are stored. MLlib models hold a reference to the session, which
    Spark 4.1 cannot serialize to executors once an ``Observation`` has been used in it.
    """

    features: Features
    intercept: float
    coefficients: tuple[float, ...] = ()

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add ``margin``: the prediction of a regression, or the log odds of a classifier."""
        coefficients = F.from_json(
            F.lit(json.dumps(self.coefficients)), "array<double>"
        )
        vector = F.unwrap_udt("features")
        weights = F.transform(
            vector["indices"], lambda i: F.zeroifnull(F.get(coefficients, i))
        )
        terms = F.zip_with(
            weights, vector["values"], lambda weight, value: weight * value
        )
        margin = F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
        hashed = self.features.hashed(self.features.computed(df))
        return hashed.select(*df.columns, margin.alias("margin"))


def fit_least_squares(
    df: DataFrame, features: Features, label: str, prior: float
) -> LinearModel:
    """Fit a linear regression on ``label``. If ``df`` is empty, the model predicts ``prior``.

    Rows are grouped by all features except the last numeric one. Each group is replaced by two
    half-weight rows, one standard deviation either side of the mean on the group's regression line.
    This preserves the means, variance and covariance, and therefore the normal equations, while
    bounding the size of the training set by the cardinality of the grouping features.
    """
    exact_cols = list(features.numbers)[:-1]
    summarized_cols = list(features.numbers)[-1:]
    aggs = [f"avg({label}) AS {label}", "count(*) AS weight"]
    for name in summarized_cols:
        aggs += [
            f"avg({name}) AS {name}",
            f"stddev_pop({name}) AS step",
            f"zeroifnull(regr_slope({label}, {name})) AS slope",
        ]
    stats = (
        features.computed(df)
        .groupBy(*features.categories, *exact_cols)
        .agg(*map(F.expr, aggs))
    )
    for name in summarized_cols:
        updates = {
            name: f"{name} + step",
            label: f"{label} + step * slope",
            "weight": "weight / 2",
        }
        stats = stats.withColumn("step", F.expr("explode(array(-step, step))"))
        stats = stats.withColumns(
            {column: F.expr(expr) for column, expr in updates.items()}
        )
    estimator = LinearRegression(labelCol=label, solver="l-bfgs", **SOLVER_SETTINGS)
    return _fit(estimator, stats, features, prior)


def fit_logistic(df: DataFrame, features: Features, label: str) -> LinearModel:
    """Fit a logistic regression on boolean ``label``, collapsing duplicates into weighted rows."""
    numeric_label = F.col(label).cast("double").alias(label)
    grouped = features.computed(df).groupBy(
        *features.categories, *features.numbers, numeric_label
    )
    weighted_df = grouped.agg(F.count("*").alias("weight"))
    estimator = LogisticRegression(labelCol=label, family="binomial", **SOLVER_SETTINGS)
    return _fit(estimator, weighted_df, features, prior=0.0)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Features,
    prior: float,
) -> LinearModel:
    train_df = checkpoint(
        features.hashed(df).select("features", "weight", estimator.getLabelCol())
    )
    if train_df.isEmpty():
        return LinearModel(features, prior)
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise RuntimeError(
            f"the fit did not converge in {estimator.getMaxIter()} iterations"
        )
    return LinearModel(
        features, model.intercept, tuple(model.coefficients.toArray().tolist())
    )
