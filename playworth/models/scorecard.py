"""Linear and logistic models, trained with MLlib and scored with a native column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playworth.sources import files

# Ridge penalty on the standardised weights. It keeps correlated features well-conditioned.
L2_REG_PARAM = 0.005

# Significant digits kept per weight, so floating-point noise in the solver doesn't vary the model.
_WEIGHT_DIGITS = 6

# Magnitude of the log-odds used when all training rows have the same label.
_MAX_LOG_ODDS = 10.0

# A standard deviation below this threshold is treated as rounding noise.
_MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class Scorecard:
    """A linear model with an intercept and per-feature weights, in log-odds if ``logistic``."""

    intercept: float
    weights: Mapping[str, float]
    logistic: bool

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label: Column, logistic: bool
    ) -> Self:
        """Fit the model on a materialised DataFrame without nulls.

        Each iteration aggregates one small matrix per task. Constant features are dropped. Empty
        input or a constant label yields an intercept-only model.
        """
        df = df.select(*feature_cols, label.cast("double").alias("label"))
        means, stddevs = _compute_mean_and_stddev(df)
        if means["label"] is None:
            return cls(0.0, {}, logistic)
        if stddevs["label"] < _MIN_STDDEV:
            label_mean = means["label"]
            return cls(
                (2 * label_mean - 1) * _MAX_LOG_ODDS if logistic else label_mean,
                {},
                logistic,
            )

        input_cols = [name for name in feature_cols if stddevs[name] >= _MIN_STDDEV]
        scaled_df = df.withColumns(
            {name: (F.col(name) - means[name]) / stddevs[name] for name in input_cols}
        )
        train_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(scaled_df)
        family = "binomial" if logistic else "gaussian"
        model = GeneralizedLinearRegression(
            family=family, regParam=L2_REG_PARAM, tol=1e-3
        ).fit(train_df)

        weights = {
            name: model.coefficients[i] / stddevs[name]
            for i, name in enumerate(input_cols)
        }
        intercept = model.intercept - sum(
            weights[name] * means[name] for name in input_cols
        )
        rounded_weights = {
            name: _round_weight(weight) for name, weight in weights.items()
        }
        return cls(_round_weight(intercept), rounded_weights, logistic)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a small, human-readable JSON file."""
        files.write_json(spark, path, asdict(self))

    def score(self) -> Column:
        """Return the prediction expression over the feature columns, a probability if logistic."""
        raw_score = sum(
            (F.col(name) * w for name, w in self.weights.items()), F.lit(self.intercept)
        )
        return 1 / (1 + F.exp(-raw_score)) if self.logistic else raw_score


def _compute_mean_and_stddev(df: DataFrame) -> tuple[Row, Row]:
    """Return the mean and population standard deviation of every column."""
    means = F.struct(*[F.avg(name).alias(name) for name in df.columns])
    stddevs = F.struct(*[F.stddev_pop(name).alias(name) for name in df.columns])
    return tuple(df.agg(means, stddevs).first())


def _round_weight(weight: float) -> float:
    return float(f"{weight:.{_WEIGHT_DIGITS}g}")
