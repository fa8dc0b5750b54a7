"""Management reports over all gameplay, without any campaign filter.

``valued_play`` is the output of :func:`playworth.operators.play.with_theo`.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playworth.config import DEFAULT_RTP
from playworth.functions.dates import first_midnight, week_start
from playworth.functions.frames import unbounded_frame
from playworth.functions.money import (
    sum_money_columns,
    rtp_or_default,
    theo_win,
    get_sum_type,
)
from playworth.functions.nulls import all_not_null
from playworth.functions.numbers import ratio_or_null, integer_divide
from playworth.operators.joins import join_as_of_day, join_dimension
from playworth.operators.ordered import RangePartitionedRows
from playworth.operators.play import has_stake, with_theo, with_week
from playworth.operators.versions import get_latest_per_key


def build_kpi_rollup(valued_play: DataFrame) -> DataFrame:
    """Roll up monetary totals and distinct users by week, brand and site.

    Includes subtotals and a grand total. ``grain`` distinguishes a subtotal from a group whose
    brand or site is null.
    """
    rollup_cols = ("game_week", "brand_id", "site_id")
    play_with_week = with_week(valued_play.where(all_not_null("aggregated_at")))
    grain = (
        F.when(F.grouping("game_week") == 1, "total")
        .when(F.grouping("brand_id") == 1, "week")
        .when(F.grouping("site_id") == 1, "brand")
        .otherwise("site")
        .alias("grain")
    )
    # A rollup copies its input once per grain, so pre-aggregate each measure as far as possible:
    # monetary totals to a few rows per week, and users to one row each per site and week.
    sum_exprs = sum_money_columns(play_with_week)
    money_totals = (
        play_with_week.groupBy(*rollup_cols)
        .agg(*sum_exprs)
        .rollup(*rollup_cols)
        .agg(grain, *sum_exprs)
    )
    user_counts = (
        play_with_week.select(*rollup_cols, "ggpass_id")
        .distinct()
        .rollup(*rollup_cols)
        .agg(grain, F.count_distinct("ggpass_id").alias("active_users"))
    )
    return join_dimension(
        money_totals, user_counts, ["grain", *rollup_cols], null_safe=True
    ).select("grain", *rollup_cols, "bet", "ggr", "theo_win", "active_users")


def build_game_hold_report(
    gameplay: DataFrame, game_rtp: DataFrame, default_rtp: Decimal = DEFAULT_RTP
) -> DataFrame:
    """Report each game's actual and theoretical hold, and the source of its RTP."""
    game_totals = (
        gameplay.where(all_not_null("bet", "ggr"))
        .groupBy("game_type")
        .agg(
            F.count_distinct("gp_id").alias("player_count"),
            F.sum("bet").alias("bet"),
            F.sum("ggr").alias("ggr"),
        )
    )
    rtp_source = (
        F.when(F.isnotnull("rtp"), "listed")
        .when(F.col("is_listed"), "null_rate")
        .otherwise("unlisted")
    )
    totals_with_theo = with_theo(game_totals, game_rtp, default_rtp)
    return totals_with_theo.select(
        "game_type",
        rtp_source.alias("rtp_source"),
        "player_count",
        "bet",
        "ggr",
        F.col("theo_win").cast(get_sum_type(totals_with_theo, "theo_win")),
        ratio_or_null(F.col("ggr"), F.col("bet")).alias("actual_hold"),
        ratio_or_null(F.col("theo_win"), F.col("bet")).alias("theo_hold"),
    )


def compute_theo_at_historic_rtp(
    gameplay: DataFrame, game_rtp: DataFrame, default_rtp: Decimal = DEFAULT_RTP
) -> DataFrame:
    """Compute theoretical win per week and provider at both the historic and the latest RTP.

    The historic RTP is the one in effect at the start of the day of play. ``changed_rows`` counts
    the rows for which the two differ.
    """
    daily_totals = (
        gameplay.where(all_not_null("aggregated_at", "bet"))
        .groupBy(
            "game_type", "aggregated_at", F.col("general_game_type").alias("provider")
        )
        .agg(F.count("*").alias("row_count"), F.sum("bet").alias("bet"))
    )
    versions = game_rtp.where(all_not_null("game_code", "updated_at")).select(
        F.col("game_code").alias("game_type"),
        first_midnight(F.col("updated_at")).alias("aggregated_at"),
        F.col("game_rtp").alias("historic_rtp"),
        "updated_at",
    )
    rtp_changes = get_latest_per_key(
        versions, ["game_type", "aggregated_at"], "updated_at", ["historic_rtp"]
    )
    totals_with_rtp = join_as_of_day(
        daily_totals, rtp_changes, ["game_type"], "aggregated_at"
    )
    historic_rtp = F.col("historic_rtp")
    is_changed = rtp_or_default(historic_rtp, default_rtp) != rtp_or_default(
        F.col("rtp"), default_rtp
    )
    totals_with_theo = with_theo(totals_with_rtp, game_rtp, default_rtp)
    sum_type = get_sum_type(totals_with_theo, "theo_win")
    return (
        with_week(totals_with_theo)
        .groupBy("game_week", "provider")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.when(is_changed, F.col("row_count")).otherwise(0)).alias(
                "changed_rows"
            ),
            F.sum(theo_win(F.col("bet"), historic_rtp, default_rtp))
            .cast(sum_type)
            .alias("theo_historic"),
            F.sum("theo_win").cast(sum_type).alias("theo_latest"),
        )
    )


def get_top_users_per_site(valued_play: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` users by theoretical win per site and week, with their share of the total.

    Spark applies the top-N limit within each partition before the ranking shuffle, so a large
    site's rows do not all end up in one task.
    """
    group_cols = ("game_week", "site_id")
    user_totals = (
        with_week(
            valued_play.where(
                all_not_null("aggregated_at", "site_id", "ggpass_id", "bet")
            )
        )
        .groupBy(*group_cols, "ggpass_id")
        .agg(*sum_money_columns(valued_play, "theo_win"))
        .where(F.col("theo_win") > 0)
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("theo_win"), "ggpass_id"
    )
    ranked = user_totals.withColumn("site_rank", F.row_number().over(rank_window))
    top_users = ranked.where(F.col("site_rank") <= top)
    site_totals = user_totals.groupBy(*group_cols).agg(
        F.sum("theo_win").alias("site_theo")
    )
    share = ratio_or_null(F.col("theo_win"), F.col("site_theo"))
    return top_users.join(site_totals, list(group_cols)).select(
        *group_cols, "site_rank", "ggpass_id", "theo_win", share.alias("share")
    )


def compute_theo_concentration(
    valued_play: DataFrame, num_buckets: int = 100
) -> DataFrame:
    """Aggregate theoretical win into equal-sized buckets of users, highest value first.

    Only users with a positive total theoretical win are included.
    """
    user_totals = (
        valued_play.where(F.isnotnull("ggpass_id"))
        .groupBy("ggpass_id")
        .agg(*sum_money_columns(valued_play, "theo_win"))
        .where(F.col("theo_win") > 0)
        .withColumn("largest_first", -F.col("theo_win"))
    )
    ranked = RangePartitionedRows.of(
        user_totals, ["largest_first", "ggpass_id"]
    ).with_running_sums(place=F.lit(1))
    bucket = 1 + integer_divide(
        (F.col("place") - 1) * num_buckets, F.col("place_total")
    )
    bucket_totals = ranked.rows.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.count("*").alias("user_count"),
        *sum_money_columns(valued_play, "theo_win"),
        F.min("theo_win").alias("min_theo"),
    )
    cumulative_window = Window.orderBy("bucket")
    unbounded_window = unbounded_frame(cumulative_window)
    share = ratio_or_null(
        F.sum("theo_win").over(cumulative_window),
        F.sum("theo_win").over(unbounded_window),
    )
    return bucket_totals.withColumn("cumulative_share", share)


def compute_weekly_retention(gameplay: DataFrame) -> DataFrame:
    """Compute weekly active users and retention for cohorts defined by the week of first stake."""
    # Deduplicate to at most one row per user and calendar week.
    active_weeks = (
        gameplay.where(all_not_null("aggregated_at", "ggpass_id"))
        .where(has_stake())
        .select("ggpass_id", week_start("aggregated_at").alias("week"))
        .distinct()
    )
    weeks_since = (F.datediff("week", "first_week") / 7).cast("int")
    cohort_counts = (
        active_weeks.withColumn(
            "first_week", F.min("week").over(Window.partitionBy("ggpass_id"))
        )
        .groupBy("first_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.first("active_users").over(
        Window.partitionBy("first_week").orderBy("weeks_since")
    )
    return cohort_counts.select(
        "first_week",
        "weeks_since",
        cohort_size.alias("starters"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )
