"""Project the cost and return of a bonus campaign for a user list with assigned offer amounts.

Projections are based on assumed response rates, not measured effects. They are not additive
across segments, because theoretical win per day is pooled over all users in the list.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.config import Assumptions
from playworth.functions.numbers import (
    finite_or_null,
    is_finite,
    ratio_or_null,
    round_metric,
    stable_mean,
    deterministic_sum,
)
from playworth.operators.offers import DAYS_COL, THEO_COL

_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(10))
)


class _Projection(NamedTuple):
    responders: Column
    gross_lift: Column
    offer_cost: Column
    net_lift: Column
    roi: Column

    def money(self) -> list[Column]:
        return [getattr(self, name).alias(name) for name in self._fields[1:]]


def aggregate_cohort(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the projection inputs per group, or into a single row if ``by`` is empty.

    The user count is distinct, but sums and means cover all rows. Each aggregate ignores null and
    non-finite values independently.
    """
    theo = finite_or_null(F.col(THEO_COL))
    days = finite_or_null(F.col(DAYS_COL))
    return users.groupBy(*by).agg(
        F.count_distinct("ggpass_id").alias("targeted_users"),
        ratio_or_null(deterministic_sum(theo), deterministic_sum(days)).alias(
            "pooled_adt"
        ),
        F.avg("cb_amount").alias("avg_offer_amount"),
        stable_mean(theo).alias("mean_theo"),
        stable_mean(days).alias("mean_days"),
    )


def compute_campaign_roi(
    users: DataFrame, label: str, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Build the single-row campaign ROI report. Each metric is rounded once, from unrounded inputs.

    ``roi_pct`` is a ratio despite its name: 5.76 means 576%.
    """
    projection = _build_projection(
        assumptions.redemption_rate, assumptions.cash_conversion, assumptions.lift_days
    )
    responders = projection.responders
    report = {
        "cohort_type": F.lit(label),
        "num_targeted_players": F.col("targeted_users"),
        "redemption_rate": F.lit(float(assumptions.redemption_rate)),
        "responding_users": round_metric(responders),
        "adt_per_player": round_metric(F.col("pooled_adt"), 2),
        "avg_days_played_per_week": round_metric(F.col("mean_days"), 2),
        "avg_total_theo_per_player_week": round_metric(F.col("mean_theo"), 2),
        "total_theo_expected": round_metric(responders * F.col("mean_theo")),
        "avg_offer_amount": round_metric(F.col("avg_offer_amount"), 2),
        "cash_conversion_factor": F.lit(float(assumptions.cash_conversion)),
        "incremental_lift_days": F.lit(float(assumptions.lift_days)),
        "num_players_increasing_days": round_metric(responders),
        "lift_in_days_played": round_metric(responders * assumptions.lift_days),
        "incremental_lift_total_theo": round_metric(projection.gross_lift),
        "redeemed_offer_amount_cost": round_metric(projection.offer_cost),
        "lift_net_theo": round_metric(
            projection.net_lift, subtracted=projection.offer_cost
        ),
        "roi_pct": round_metric(projection.roi, 2, subtracted=1.0),
    }
    return aggregate_cohort(users).select(
        *[value.alias(name) for name, value in report.items()]
    )


def compute_roi_by_group(
    users: DataFrame, by: Sequence[str], assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Compute the unrounded ROI projection per group, for example per cluster."""
    projection = _build_projection(
        assumptions.redemption_rate, assumptions.cash_conversion, assumptions.lift_days
    )
    return aggregate_cohort(users, by).select(
        *by, "targeted_users", "pooled_adt", "avg_offer_amount", *projection.money()
    )


def compute_roi_sensitivity(
    users: DataFrame,
    redemption_pcts: Sequence[int],
    conversion_pcts: Sequence[int],
    lift_days_pcts: Sequence[int],
) -> DataFrame:
    """Compute the unrounded projection for every combination of assumptions, given as percentages.

    ``break_even_days`` is the number of extra days played per redeemer that covers the bonus cost.
    """
    pct_cols = ("redemption_pct", "conversion_pct", "lift_days_pct")
    scenarios = [
        F.struct(
            *[
                F.lit(pct).alias(name)
                for name, pct in zip(pct_cols, scenario, strict=True)
            ]
        )
        for scenario in product(redemption_pcts, conversion_pcts, lift_days_pcts)
    ]
    redemption, conversion, lift_days = (F.col(name) / 100 for name in pct_cols)
    break_even = ratio_or_null(
        F.col("avg_offer_amount") * conversion, F.col("pooled_adt")
    )
    return (
        aggregate_cohort(users)
        .select("*", F.inline(F.array(*scenarios)))
        .select(
            *pct_cols,
            *_build_projection(redemption, conversion, lift_days).money(),
            break_even.alias("break_even_days"),
        )
    )


def bootstrap_roi_interval(
    users: DataFrame,
    seed: int,
    assumptions: Assumptions = Assumptions(),
    confidence: float = 0.95,
    resamples: int = 800,
) -> DataFrame:
    """Estimate ROI over the complete rows, with a Poisson bootstrap confidence interval.

    Each resample weights every row by a Poisson count derived from a seeded hash of its ``row_no``.
    Weighted values are aggregated map-side, so each task shuffles only one row per resample.
    """
    is_complete = (
        is_finite(F.col(THEO_COL))
        & is_finite(F.col(DAYS_COL))
        & F.isnotnull("cb_amount")
    )
    # Resample 0 is the original sample.
    is_original = F.col("resample") == 0
    weight = F.col("weight")
    adt = ratio_or_null(
        deterministic_sum(weight * F.col(THEO_COL)),
        deterministic_sum(weight * F.col(DAYS_COL)),
    )
    avg_bonus = ratio_or_null(F.sum(weight * F.col("cb_amount")), F.sum(weight))
    payback = ratio_or_null(
        adt * assumptions.lift_days, avg_bonus * assumptions.cash_conversion
    )
    resample_stats = (
        users.where(is_complete)
        .select("row_no", "cb_amount", THEO_COL, DAYS_COL)
        # Rows are small but CPU-intensive, so repartition to use all cores even for small inputs.
        .repartition(users.sparkSession.sparkContext.defaultParallelism, "row_no")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn(
            "uniform", F.xxhash64(F.lit(seed), "resample", "row_no") / 2.0**64 + 0.5
        )
        .withColumn(
            "weight",
            F.when(is_original, 1).otherwise(_poisson_from_uniform(F.col("uniform"))),
        )
        .groupBy("resample")
        .agg(F.sum(weight).alias("rows"), payback.alias("payback"))
    )
    roi = F.col("payback") - 1
    tail = (1 - confidence) / 2
    estimate = F.max(F.when(is_original, roi))
    bounds = F.when(
        estimate.isNotNull(), F.percentile(F.when(~is_original, roi), [tail, 1 - tail])
    )
    return resample_stats.agg(
        F.coalesce(F.max(F.when(is_original, F.col("rows"))), F.lit(0)).alias(
            "row_count"
        ),
        estimate.alias("roi"),
        bounds[0].alias("roi_low"),
        bounds[1].alias("roi_high"),
    )


def _build_projection(
    redemption: Column | float, conversion: Column | float, lift_days: Column | float
) -> _Projection:
    """Build the lift, cost and ROI expressions over the output of :func:`aggregate_cohort`."""
    responders = F.col("targeted_users").cast("double") * redemption
    gross = responders * lift_days * F.col("pooled_adt")
    cost = responders * F.col("avg_offer_amount") * conversion
    return _Projection(
        responders, gross, cost, gross - cost, ratio_or_null(gross - cost, cost)
    )


def _poisson_from_uniform(uniform: Column) -> Column:
    """Convert a uniform value between 0 and 1 to a Poisson(1) count using the inverse CDF."""
    return sum((uniform >= threshold).cast("int") for threshold in _POISSON_CDF)
