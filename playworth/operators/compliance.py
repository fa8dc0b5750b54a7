"""Responsible-gaming and bonus compliance checks for gameplay, mailings and user lists."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.functions.dates import first_midnight
from playworth.functions.money import sum_money_columns
from playworth.functions.nulls import all_not_null
from playworth.operators.eligibility import build_eligibility_checks
from playworth.operators.experiments import was_sent
from playworth.operators.identity import group_linked_players, get_user_player_pairs
from playworth.operators.joins import join_as_of_day, fits_broadcast, join_dimension
from playworth.operators.play import has_stake, played_since
from playworth.operators.versions import GAME_LIMITS, get_latest_per_key

_ACCOUNT_KEY = ("gp_id", "brand_id")


def filter_self_excluded_days(
    account_days: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Keep the rows, one per player, brand and ``aggregated_at``, whose day began self-excluded.

    Versions without a time are ignored. If versions at one instant disagree, the exclusion wins.
    """
    is_excluded = F.col("is_self_excluded").eqNullSafe(True)
    status_changes = (
        accounts.where(all_not_null("gp_id", "updated_at"))
        .groupBy(
            *_ACCOUNT_KEY, first_midnight(F.col("updated_at")).alias("aggregated_at")
        )
        .agg(
            F.max_by(is_excluded, F.struct("updated_at", is_excluded)).alias("excluded")
        )
    )
    days_with_status = join_as_of_day(
        account_days, status_changes, _ACCOUNT_KEY, "aggregated_at"
    )
    return days_with_status.where("excluded").drop("excluded")


def find_play_while_self_excluded(
    gameplay: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Stakes accepted on days that a player began self-excluded under that brand."""
    candidate_days = _aggregate_daily_stakes(
        gameplay, of=_get_ever_excluded_accounts(accounts)
    )
    return (
        filter_self_excluded_days(candidate_days, accounts)
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            F.sum("row_count").alias("breach_rows"),
            F.count("*").alias("breach_days"),
            *sum_money_columns(gameplay, "bet"),
            F.min("aggregated_at").alias("first_day"),
            F.max("aggregated_at").alias("last_day"),
        )
    )


def get_active_limits(game_limits: DataFrame) -> DataFrame:
    """Return each player and brand whose latest version has a game limit, with ``limit_time``."""
    versions = game_limits.withColumnsRenamed(
        {"brandid": "brand_id", "updatedat": "limit_time"}
    )
    latest = get_latest_per_key(
        versions.where(all_not_null(*_ACCOUNT_KEY)),
        _ACCOUNT_KEY,
        "limit_time",
        GAME_LIMITS.values,
    )
    return latest.where(~build_eligibility_checks()["game_limit"]).select(
        *_ACCOUNT_KEY, "limit_time"
    )


def find_limit_violations(gameplay: DataFrame, limits: DataFrame) -> DataFrame:
    """Return one row per player, brand and ``play_date`` with stakes after the limit's start date.

    A limit with a null timestamp applies to all dates.
    """
    limit_applies = F.isnull("limit_time") | (
        F.col("aggregated_at") > F.col("limit_time").cast("date")
    )
    return (
        _aggregate_daily_stakes(gameplay, of=limits)
        .where(limit_applies)
        .select(*_ACCOUNT_KEY, F.col("aggregated_at").alias("play_date"), "limit_time")
    )


def screen_user_list(
    users: DataFrame, gameplay: DataFrame, eligible_players: DataFrame
) -> DataFrame:
    """Assign each listed user a ``verdict`` based on how many of their players are eligible.

    The verdict is ``clear`` if all are eligible, ``mixed`` if some are, ``blocked`` if none are and
    ``unknown`` if the user has no gameplay.
    """
    players = join_dimension(
        get_user_player_pairs(gameplay),
        eligible_players.withColumn("eligible", F.lit(True)),
        ["gp_id"],
    )
    counts = players.groupBy("ggpass_id").agg(
        F.count("*").alias("player_count"), F.count("eligible").alias("eligible_count")
    )
    verdict = (
        F.when(F.col("player_count") == 0, "unknown")
        .when(F.col("eligible_count") == F.col("player_count"), "clear")
        .when(F.col("eligible_count") == 0, "blocked")
        .otherwise("mixed")
    )
    user_ids = users.where(all_not_null("ggpass_id")).select("ggpass_id").distinct()
    return (
        user_ids.join(counts, "ggpass_id", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def find_offers_to_self_excluded(
    bonus_offers: DataFrame, gameplay: DataFrame, accounts: DataFrame
) -> DataFrame:
    """The bonuses sent on a day that some player of their user began self-excluded.

    An exclusion counts whatever brand it was made under, and also if it names none. An offer whose
    arm is unknown counts as sent if it has a bonus or a claim.
    """
    sent_offers = _with_send_date(bonus_offers.where(was_sent()))
    candidate_accounts = get_user_player_pairs(gameplay).join(
        _get_ever_excluded_accounts(accounts), "gp_id"
    )
    send_days = sent_offers.select(
        "ggpass_id", F.col("send_date").alias("aggregated_at")
    ).distinct()
    candidate_days = send_days.join(candidate_accounts, "ggpass_id")
    excluded_days = filter_self_excluded_days(
        candidate_days.drop("ggpass_id").distinct(), accounts
    )
    excluded_users = (
        candidate_days.join(excluded_days, ["gp_id", "aggregated_at"], "left_semi")
        .groupBy("ggpass_id", F.col("aggregated_at").alias("send_date"))
        .agg(F.count_distinct("gp_id").alias("excluded_players"))
    )
    return join_dimension(
        sent_offers, excluded_users, ["ggpass_id", "send_date"], "inner"
    ).select(
        "offer_id",
        "ggpass_id",
        "send_date",
        "cb_amount",
        F.isnotnull("redeemed_at").alias("redeemed"),
        "excluded_players",
    )


def find_repeated_bonus_claims(
    bonus_offers: DataFrame, gameplay: DataFrame, since: date
) -> DataFrame:
    """Find groups of linked players that redeemed more than one bonus from the same mailing.

    Every claim with a user ID and a send time counts, regardless of experiment arm. A user with no
    gameplay forms their own group, with a null ``group_id`` and a ``group_size`` of 0.
    ``first_user`` is the smallest user ID with a claim.
    """
    user_players = get_user_player_pairs(
        gameplay.where(played_since(since) & (F.col("ggpass_id") != ""))
    )
    # Players that share a user ID are linked, so each user maps to a single group.
    user_groups = (
        join_dimension(
            user_players, group_linked_players(gameplay, since), ["gp_id"], "inner"
        )
        .select("ggpass_id", "group_id", "group_size")
        .distinct()
    )
    is_claimed = F.isnotnull("redeemed_at") & (F.col("ggpass_id") != "")
    return (
        join_dimension(
            _with_send_date(bonus_offers.where(is_claimed)), user_groups, ["ggpass_id"]
        )
        .groupBy(
            "send_date",
            "group_id",
            F.coalesce("group_size", F.lit(0)).alias("group_size"),
            F.when(F.isnull("group_id"), F.col("ggpass_id")).alias("lone_user"),
        )
        .agg(
            F.min("ggpass_id").alias("first_user"),
            F.count("*").alias("claims"),
            F.count_distinct("ggpass_id").alias("claiming_users"),
            F.sum("cash_paid").alias("cash_paid"),
        )
        .where(F.col("claims") > 1)
        .drop("lone_user")
    )


def _with_send_date(offers: DataFrame) -> DataFrame:
    valid_offers = offers.where(all_not_null("ggpass_id", "sent_at"))
    return valid_offers.withColumn("send_date", F.col("sent_at").cast("date"))


def _get_ever_excluded_accounts(accounts: DataFrame) -> DataFrame:
    return (
        accounts.where(all_not_null("gp_id") & F.col("is_self_excluded"))
        .select(*_ACCOUNT_KEY)
        .distinct()
    )


def _aggregate_daily_stakes(gameplay: DataFrame, of: DataFrame) -> DataFrame:
    """Aggregate daily row counts and stakes for the accounts in ``of``, keeping its columns."""
    stakes = gameplay.where(all_not_null(*_ACCOUNT_KEY, "aggregated_at") & has_stake())
    if fits_broadcast(of):
        # A broadcast semi join drops other accounts at the scan, before aggregation and shuffle.
        stakes = stakes.join(F.broadcast(of), list(_ACCOUNT_KEY), "left_semi")
    daily_stakes = stakes.groupBy(*_ACCOUNT_KEY, "aggregated_at").agg(
        F.count("*").alias("row_count"), F.sum("bet").alias("bet")
    )
    return join_dimension(daily_stakes, of, _ACCOUNT_KEY, "inner")
