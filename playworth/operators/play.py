"""Compute theoretical win for raw gameplay and aggregate it by week.

These functions accept ``gameplay`` as a batch or streaming DataFrame.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.config import DEFAULT_RTP
from playworth.functions.dates import (
    MAX_BITMASK_DAYS,
    count_days,
    date_array_literal,
    day_bit,
    week_start,
)
from playworth.functions.money import sum_money_columns, theo_win
from playworth.functions.nulls import all_not_null
from playworth.functions.numbers import integer_divide
from playworth.operators.joins import broadcast_if_small, join_dimension
from playworth.operators.versions import get_latest_per_key


def played_since(start_date: date) -> Column:
    """Match rows dated on or after ``start_date``. Allows partition pruning by date."""
    return F.col("aggregated_at") >= start_date


def is_on_sites(sites: Sequence[str]) -> Column:
    """Match rows whose site is exactly one of ``sites``."""
    return F.col("site_id").isin(*sites)


def has_provider(provider: str) -> Column:
    """Match rows whose game provider is exactly ``provider``."""
    return F.col("general_game_type") == provider


def has_stake() -> Column:
    """Match rows with a positive ``bet``, which excludes reversals and fully reversed weeks."""
    return F.isnotnull("bet") & (F.col("bet") > 0)


def get_latest_rtp(game_rtp: DataFrame) -> DataFrame:
    """Return the latest ``rtp`` for each game, even if it is null."""
    versions = game_rtp.where(F.isnotnull("game_code")).withColumnRenamed(
        "game_rtp", "rtp"
    )
    return get_latest_per_key(versions, ["game_code"], "updated_at", ["rtp"])


def with_theo(
    gameplay: DataFrame, game_rtp: DataFrame, default_rtp: Decimal = DEFAULT_RTP
) -> DataFrame:
    """Compute each row's theoretical win at its game's latest RTP, regardless of the play date.

    Adds ``theo_win``, the recorded ``rtp``, and ``is_listed``, which is null for unknown games.
    """
    rtp_lookup = get_latest_rtp(game_rtp).select(
        F.col("game_code").alias("game_type"), "rtp", F.lit(True).alias("is_listed")
    )
    return join_dimension(
        gameplay, broadcast_if_small(rtp_lookup), ["game_type"]
    ).withColumn("theo_win", theo_win(F.col("bet"), F.col("rtp"), default_rtp))


def with_week(gameplay: DataFrame) -> DataFrame:
    """Add ``game_week`` and a ``weekdays`` bitmask encoding the row's day of the week."""
    day = F.col("aggregated_at")
    return gameplay.withColumns(
        {"game_week": week_start(day), "weekdays": day_bit(F.weekday(day))}
    )


def aggregate_weekly_totals(play: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate gameplay with ``theo_win``, or existing weekly totals, by ``game_week`` and ``keys``."""
    return play.groupBy("game_week", *keys).agg(
        *sum_money_columns(play), F.bit_or("weekdays").alias("weekdays")
    )


def with_days_played(totals: DataFrame) -> DataFrame:
    """Replace the ``weekdays`` bitmask in weekly totals with a ``days_played`` count."""
    return totals.withColumn("days_played", count_days("weekdays")).drop("weekdays")


def aggregate_user_weeks(valued_play: DataFrame) -> DataFrame:
    """Aggregate stakes, revenue, theoretical win and days played per user and week.

    Fully reversed weeks are included.
    """
    play_with_week = with_week(
        valued_play.where(all_not_null("aggregated_at", "ggpass_id"))
    )
    return with_days_played(aggregate_weekly_totals(play_with_week, ["ggpass_id"]))


def aggregate_active_user_weeks(valued_play: DataFrame) -> DataFrame:
    """Return the rows of :func:`aggregate_user_weeks` with a positive net stake."""
    return aggregate_user_weeks(valued_play).where(has_stake())


def collect_distinct_dates(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct non-null dates to the driver.

    The result is bounded by the number of calendar days. Dates are collected as strings so that
    values outside Python's date range do not fail conversion.
    """
    days = df.where(all_not_null(column)).select(column).distinct()
    return [day for (day,) in days.select(F.col(column).cast("string")).collect()]


def get_daily_play_around_dates(
    play: DataFrame, amount_col: str, dates: Sequence[date | str], offsets: range
) -> DataFrame:
    """Return each user's daily play at the given day ``offsets`` from a short list of ``dates``.

    Each row has ``ggpass_id``, the reference date ``as_of``, ``offset`` and the day's ``amount``.
    """
    as_of_dates = F.array_distinct(date_array_literal(dates))
    daily_play = _aggregate_user_days(
        play, amount_col, F.array_min(as_of_dates), F.array_max(as_of_dates), offsets
    )
    return _filter_by_offset(
        daily_play.withColumn("as_of", F.explode(as_of_dates)), offsets
    )


def get_daily_play_around_user_dates(
    play: DataFrame, amount_col: str, user_dates: DataFrame, offsets: range
) -> DataFrame:
    """Like :func:`get_daily_play_around_dates`, but with separate reference dates per user.

    ``user_dates`` has the columns ``ggpass_id`` and ``as_of``. Play is aggregated by user and day
    once, and each day is joined only to that user's nearby dates. There is therefore at most one
    row per user, date and offset, regardless of how many dates other users have.
    """
    user_dates = user_dates.select("ggpass_id", "as_of").distinct()
    date_bounds = user_dates.agg(
        F.min("as_of").cast("string"), F.max("as_of").cast("string")
    ).first()
    daily_play = _aggregate_user_days(
        play, amount_col, *[F.lit(day).cast("date") for day in date_bounds], offsets
    )

    def get_date_bin(day: Column) -> Column:
        return integer_divide(F.unix_date(day), len(offsets))

    # Bins are as long as the window, so a window overlaps at most two of them.
    boundary_bins = [
        get_date_bin(F.col("as_of") + offset) for offset in (offsets[0], offsets[-1])
    ]
    binned_dates = user_dates.withColumn(
        "period", F.explode(F.array_distinct(F.array(*boundary_bins)))
    )
    daily_play = daily_play.withColumn("period", get_date_bin(F.col("aggregated_at")))
    return _filter_by_offset(
        daily_play.join(binned_dates, ["ggpass_id", "period"]), offsets
    )


def _aggregate_user_days(
    play: DataFrame, amount_col: str, min_date: Column, max_date: Column, offsets: range
) -> DataFrame:
    if len(offsets) > MAX_BITMASK_DAYS:
        raise ValueError(f"a window covers at most {MAX_BITMASK_DAYS} days")
    in_date_range = F.col("aggregated_at").between(
        min_date + offsets[0], max_date + offsets[-1]
    )
    return (
        play.where(all_not_null("ggpass_id") & in_date_range)
        .groupBy("ggpass_id", "aggregated_at")
        .agg(F.sum(amount_col).cast("double").alias("amount"))
    )


def _filter_by_offset(df: DataFrame, offsets: range) -> DataFrame:
    offset = F.datediff("aggregated_at", "as_of")
    filtered = df.where(offset.between(offsets[0], offsets[-1]))
    return filtered.select("ggpass_id", "as_of", offset.alias("offset"), "amount")
