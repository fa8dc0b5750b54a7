"""Approximate aggregations using sketches that can be merged across tasks and periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.functions.nulls import all_not_null
from playworth.operators.play import with_week

# 2**14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_user_sketches(gameplay: DataFrame) -> DataFrame:
    """Build an exact ``row_count`` and a HyperLogLog sketch of ``users`` per provider and week."""
    valid_rows = gameplay.where(
        all_not_null("aggregated_at", "ggpass_id", "general_game_type")
    )
    return (
        with_week(valid_rows)
        .groupBy(F.col("general_game_type").alias("provider"), "game_week")
        .agg(
            F.count("*").alias("row_count"),
            # Hash the id first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("ggpass_id"), _HLL_LG_CONFIG_K).alias("users"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per provider and week, with totals in which rolled-up keys are null."""
    return sketches.cube("provider", "game_week").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
    )


def estimate_weekly_value_quantiles(
    user_weeks: DataFrame, percentiles: Sequence[int], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate weekly percentiles of theoretical win per user. Values are not interpolated."""
    quantiles = F.percentile_approx(
        F.col("theo_win").cast("double"),
        [p / 100 for p in percentiles],
        round(1 / rank_error),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        user_weeks.groupBy("game_week")
        .agg(F.count("*").alias("user_count"), quantiles.alias("quantiles"))
        .select("*", F.explode(by_percentile).alias("percentile_no", "theo_win"))
        .select("game_week", "percentile_no", "user_count", "theo_win")
    )
