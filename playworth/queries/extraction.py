"""Queries for the weekly KPI extract, its lookup tables and the audiences derived from it."""

from pyspark.sql import DataFrame, SparkSession

from playworth.operators import identity, play, users
from playworth.operators.weekly_kpi import (
    EXTRACT_TABLES,
    weekly_kpi,
    build_weekly_kpi_by_provider,
)
from playworth.plans.extract import run_extraction
from playworth.queries.audience import ELIGIBLE_PLAYERS_SQL
from playworth.queries.standard import (
    MIN_WEEKLY_THEO,
    REPORT_DATE,
    SCOPE,
    load_gameplay_with_theo,
)
from playworth.sources.scratch import new_scratch_path
from playworth.sources.warehouse import Warehouse

HISTORY_PREDICATE = f"aggregated_at >= '{SCOPE.history_start}'"
SITE_PREDICATE = f"site_id IN {SCOPE.sites}"
MONEY_TOTALS = """sum(bet)::DECIMAL(28,5) AS bet, sum(ggr)::DECIMAL(30,7) AS ggr,
    sum(theo)::DECIMAL(36,9) AS theo_win"""


def latest_game_rtp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest return-to-player (RTP) rate for each game."""
    return play.get_latest_rtp(Warehouse(spark, data_dir).table("game_rtp"))


LATEST_GAME_RTP_SQL = """
SELECT DISTINCT ON (game_code) game_code, g.game_rtp AS rtp, updated_at
FROM game_rtp g WHERE game_code IS NOT NULL ORDER BY updated_at DESC NULLS LAST, rtp
"""

VALUED_PLAY_SQL = f"""
SELECT g.*, date_trunc('week', aggregated_at)::DATE AS game_week, game_code, rtp,
       bet::DECIMAL(28,5) * (1 - coalesce(rtp, 0.96)) AS theo
FROM gameplay g LEFT JOIN ({LATEST_GAME_RTP_SQL}) ON game_code = game_type
"""


def weekly_user_theo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bets, revenue, theoretical win and days played by user and week.

    No campaign filter is applied.
    """
    return play.aggregate_active_user_weeks(load_gameplay_with_theo(spark, data_dir))


WEEKLY_USER_THEO_SQL = f"""
SELECT game_week, ggpass_id, {MONEY_TOTALS}, count(DISTINCT aggregated_at) AS days_played
FROM ({VALUED_PLAY_SQL}) WHERE game_week IS NOT NULL AND ggpass_id IS NOT NULL
GROUP BY ALL HAVING sum(bet) > 0
"""


def latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's user id, nickname, brand and site from their latest gameplay record."""
    return identity.get_latest_profile(
        Warehouse(spark, data_dir).table("gameplay"), SCOPE.history_start
    )


LATEST_PROFILE_SQL = f"""
SELECT DISTINCT ON (gp_id) gp_id, ggpass_id, nickname, brand_id, site_id,
       aggregated_at AS last_played
FROM gameplay WHERE {HISTORY_PREDICATE} AND gp_id IS NOT NULL
ORDER BY aggregated_at DESC, ggpass_id, nickname, brand_id, site_id
"""


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game category with the highest total bet for each player."""
    gameplay_df = Warehouse(spark, data_dir).table("gameplay")
    return identity.top_category(gameplay_df, SCOPE.history_start, SCOPE.sites)


TOP_CATEGORY_SQL = f"""
SELECT DISTINCT ON (gp_id) gp_id, category_id AS top_category, sum(bet)::DECIMAL(28,5) AS total_bet
FROM gameplay WHERE {HISTORY_PREDICATE} AND {SITE_PREDICATE} AND gp_id IS NOT NULL
GROUP BY gp_id, category_id ORDER BY total_bet DESC NULLS LAST, category_id
"""


def unambiguous_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nicknames that map to exactly one player, so offers cannot reach the wrong person."""
    gameplay_df = Warehouse(spark, data_dir).table("gameplay")
    return identity.find_unambiguous_nicknames(gameplay_df, SCOPE.history_start)


UNAMBIGUOUS_NICKNAMES_SQL = f"""
SELECT nickname, any_value(gp_id) AS gp_id FROM gameplay
WHERE {HISTORY_PREDICATE} AND nickname IS NOT NULL GROUP BY nickname HAVING count(DISTINCT gp_id) = 1
"""


def linked_player_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players linked by shared user ids or nicknames, who could claim a bonus twice."""
    gameplay_df = Warehouse(spark, data_dir).table("gameplay")
    return identity.group_linked_players(gameplay_df, SCOPE.history_start)


LINKED_PLAYER_GROUPS_SQL = f"""
WITH RECURSIVE aliases AS (
    SELECT DISTINCT gp_id, ggpass_id, nickname FROM gameplay
    WHERE {HISTORY_PREDICATE} AND gp_id IS NOT NULL
), links AS (
    SELECT a.gp_id, b.gp_id AS other FROM aliases a JOIN aliases b USING (ggpass_id)
    WHERE ggpass_id <> ''
    UNION SELECT a.gp_id, b.gp_id FROM aliases a JOIN aliases b USING (nickname)
    WHERE nickname <> ''
), reach AS (
    SELECT gp_id, gp_id AS reached FROM aliases
    UNION SELECT links.gp_id, reached FROM links JOIN reach ON reach.gp_id = other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT gp_id, min(reached) AS group_id FROM reach GROUP BY gp_id)
"""


def weekly_kpi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job, exporting weekly KPIs for contactable players to CSV."""
    return run_extraction(
        Warehouse(spark, data_dir), SCOPE, new_scratch_path(spark, "weekly-kpi")
    )


# All gameplay rows, enriched with player attributes and a boolean flag for each extract filter.
ASSESSED_PLAY_SQL = f"""
SELECT game_week, v.ggpass_id, p.nickname, p.brand_id, p.site_id, top_category,
       general_game_type AS provider, gp_id, aggregated_at, bet, ggr, theo,
       (aggregated_at >= '{SCOPE.kpi_start}') IS TRUE AS recent, (v.{SITE_PREDICATE}) IS TRUE AS on_site,
       (gp_id IN ({ELIGIBLE_PLAYERS_SQL})) IS TRUE AS eligible,
       (v.nickname IN (SELECT nickname FROM ({UNAMBIGUOUS_NICKNAMES_SQL}))) IS TRUE AS unambiguous
FROM ({VALUED_PLAY_SQL}) v
LEFT JOIN ({LATEST_PROFILE_SQL}) p USING (gp_id) LEFT JOIN ({TOP_CATEGORY_SQL}) USING (gp_id)
"""

_PROVIDER_WEEKS_QUERY = f"""
SELECT provider, game_week, ggpass_id, replace(ggpass_id, '-', '') AS cid, nickname, brand_id,
       site_id, top_category, {MONEY_TOTALS}, count(DISTINCT aggregated_at) AS days_played
FROM ({ASSESSED_PLAY_SQL}) WHERE recent AND on_site AND eligible AND unambiguous
GROUP BY ALL HAVING sum(bet) > 0
"""

WEEKLY_KPI_SQL = f"""
SELECT * EXCLUDE (provider) FROM ({_PROVIDER_WEEKS_QUERY}) WHERE provider = '{SCOPE.provider}'
"""


def provider_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise audience size and value per game provider, to help choose which to promote next."""
    tables = Warehouse(spark, data_dir).tables(EXTRACT_TABLES)
    return users.summarise_provider_audiences(
        build_weekly_kpi_by_provider(tables, SCOPE), MIN_WEEKLY_THEO
    )


PROVIDER_AUDIENCES_SQL = f"""
WITH means AS (
    SELECT provider, ggpass_id, avg(theo_win) AS theo, avg(days_played) AS days,
           sum(theo_win) >= 10 * count(*) AS targeted
    FROM ({_PROVIDER_WEEKS_QUERY}) WHERE provider IS NOT NULL AND ggpass_id <> '' GROUP BY ALL
)
SELECT provider, count(*) AS active_users, count(*) FILTER (targeted) AS targeted_users,
       count(*) FILTER (targeted AND campaigns = 1) AS exclusive_users,
       sum(theo) FILTER (targeted) / sum(days) FILTER (targeted) AS pooled_adt,
       targeted_users * 0.30 * pooled_adt AS gross_lift
FROM (SELECT *, count(*) FILTER (targeted) OVER (PARTITION BY ggpass_id) AS campaigns FROM means)
GROUP BY provider
"""


def lapsed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a win-back audience of valuable, contactable users with no bets in four weeks."""
    tables = Warehouse(spark, data_dir).tables(EXTRACT_TABLES)
    return users.find_lapsed_users(
        weekly_kpi(tables, SCOPE),
        tables["gameplay"],
        today=REPORT_DATE,
        min_idle_days=28,
        min_weekly_theo=MIN_WEEKLY_THEO,
    )


LAPSED_USERS_SQL = f"""
WITH means AS (
    SELECT ggpass_id, avg(theo_win) AS avg_weekly_theo_win,
           avg(days_played) AS avg_weekly_days_played
    FROM ({WEEKLY_KPI_SQL}) WHERE ggpass_id <> ''
    GROUP BY ggpass_id HAVING sum(theo_win) >= 10 * count(*)
), stakes AS (
    SELECT ggpass_id, max(aggregated_at) AS last_played FROM gameplay WHERE bet > 0 GROUP BY ALL
)
SELECT *, (DATE '{REPORT_DATE}' - last_played)::INTEGER AS idle_days
FROM means JOIN stakes USING (ggpass_id) WHERE idle_days >= 28
"""
