"""Evaluation metrics for model predictions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.functions.numbers import ratio_or_null
from playworth.operators.ordered import RangePartitionedRows


class RankingMetrics(NamedTuple):
    """Area under the ROC curve, mean predicted probability and observed positive rate."""

    rows: int
    auc: float | None
    mean_probability: float | None
    observed_share: float | None


class ForecastMetrics(NamedTuple):
    """Mean squared error and the fraction of variance unexplained (MSE / variance of actuals)."""

    rows: int
    mean_squared_error: float | None
    unexplained_share: float | None


class UpliftMetrics(NamedTuple):
    """Incremental days per sent offer in a held-out mailing: predicted and measured vs. control."""

    send_date: str | None
    sent_offers: int
    predicted_extra_days: float | None
    measured_extra_days: float | None
    standard_error: float | None


def evaluate_ranking(scored: DataFrame, label_col: str) -> RankingMetrics:
    """Evaluate the ``probability`` column against a boolean ``label_col``. The AUC is exact."""
    counts_by_score = scored.groupBy("probability").agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
        F.sum("probability").alias("expected"),
    )
    ranked = (
        RangePartitionedRows.of(counts_by_score, ["probability"])
        .with_running_sums(so_far=F.col("misses"))
        .rows
    )
    negatives_below = F.col("so_far") - F.col("misses") / 2
    positives = F.sum("hits")
    negatives = F.sum("misses")
    metrics = ranked.withColumn("beaten", negatives_below).agg(
        F.coalesce(positives + negatives, F.lit(0)),
        ratio_or_null(
            F.sum(F.col("hits") * F.col("beaten")), positives.cast("double") * negatives
        ),
        ratio_or_null(F.sum("expected"), positives + negatives),
        ratio_or_null(positives, positives + negatives),
    )
    return RankingMetrics(*metrics.first())


def evaluate_forecast(
    scored: DataFrame, actual: Column, predicted: Column
) -> ForecastMetrics:
    """Evaluate a numeric prediction against the actual values."""
    mse = F.avg(F.pow(predicted - actual, 2))
    metrics = scored.agg(F.count("*"), mse, ratio_or_null(mse, F.var_pop(actual)))
    return ForecastMetrics(*metrics.first())
