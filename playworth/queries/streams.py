"""Streaming queries that each process all available input from a fresh checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from playworth.operators.versions import HISTORIES
from playworth.queries.audience import ELIGIBLE_PLAYERS_SQL
from playworth.queries.extraction import HISTORY_PREDICATE
from playworth.queries.standard import SCOPE
from playworth.sources.schemas import INGESTED_GAMEPLAY
from playworth.sources.scratch import new_scratch_path
from playworth.sources.warehouse import Warehouse
from playworth.streaming import accounts, play
from playworth.streaming.site_totals import follow_site_totals


def stream_weekly_theo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each user's weekly metrics from the gameplay stream."""
    warehouse = Warehouse(spark, data_dir)
    job_dir = new_scratch_path(spark, "weekly-theo")
    job = play.build_weekly_theo_job(
        warehouse.stream("gameplay"), warehouse.table("game_rtp"), job_dir
    )
    return job.catch_up()


def stream_consent_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest consent per player, product and channel from a change stream."""
    consent_stream = Warehouse(spark, data_dir).stream("consent")
    return accounts.build_consent_job(
        consent_stream, new_scratch_path(spark, "consent-state")
    ).catch_up()


CONSENT_STATE_SQL = """
SELECT DISTINCT ON (player_id, product_type, channel_type) player_id, product_type, channel_type,
       brand_id, is_marketing_consent, marketing_consent_updated_at
FROM consent WHERE player_id IS NOT NULL AND product_type IS NOT NULL AND channel_type IS NOT NULL
ORDER BY marketing_consent_updated_at DESC NULLS LAST, brand_id, is_marketing_consent
"""


def stream_eligible_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each player's contact eligibility from five change streams."""
    warehouse = Warehouse(spark, data_dir)
    job_dir = new_scratch_path(spark, "contact-list")
    change_streams = {
        history.name: warehouse.stream(history.name) for history in HISTORIES
    }
    return accounts.build_eligibility_job(
        warehouse.table("players"), change_streams, job_dir
    ).catch_up()


CONTACT_LIST_SQL = f"""
SELECT DISTINCT gpid AS gp_id, gpid IN ({ELIGIBLE_PLAYERS_SQL}) AS is_eligible
FROM players WHERE gpid IS NOT NULL
"""


def stream_shared_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a nickname as soon as a second player uses it."""
    gameplay_stream = Warehouse(spark, data_dir).stream("gameplay")
    job_dir = new_scratch_path(spark, "nicknames")
    return play.build_shared_nicknames_job(
        gameplay_stream, SCOPE.history_start, job_dir
    ).catch_up()


SHARED_NICKNAMES_SQL = f"""
SELECT nickname, count(*) AS player_count, min(first_day) AS first_used,
       list(first_day ORDER BY first_day)[2] AS shared_since
FROM (SELECT nickname, gp_id, min(aggregated_at) AS first_day FROM gameplay
      WHERE {HISTORY_PREDICATE} AND nickname IS NOT NULL AND gp_id IS NOT NULL GROUP BY ALL)
GROUP BY nickname HAVING count(*) > 1
"""


def stream_restricted_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per player, brand and day with bets placed despite a game limit."""
    warehouse = Warehouse(spark, data_dir)
    job_dir = new_scratch_path(spark, "restricted-play")
    limits_df = warehouse.table("game_limits")
    return play.build_restricted_play_job(
        warehouse.stream("gameplay"), limits_df, job_dir
    ).catch_up()


RESTRICTED_PLAY_SQL = """
SELECT DISTINCT g.gp_id, brand_id, aggregated_at AS play_date, updatedat AS limit_time
FROM gameplay g
JOIN (SELECT DISTINCT ON (gp_id, brandid) * FROM game_limits
      ORDER BY updatedat DESC NULLS LAST, casino, slot, livedealer) l
  ON l.gp_id = g.gp_id AND brandid = brand_id
WHERE (casino OR slot OR livedealer) AND bet > 0 AND aggregated_at IS NOT NULL
  AND (aggregated_at > updatedat::DATE) IS NOT FALSE
"""


def stream_daily_site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per site, deduplicating redelivered rows."""
    gameplay_stream = Warehouse(spark, data_dir).stream("gameplay", INGESTED_GAMEPLAY)
    return follow_site_totals(
        gameplay_stream, new_scratch_path(spark, "site-totals")
    ).catch_up()


DAILY_SITE_TOTALS_SQL = """
SELECT aggregated_at, site_id, count(*) AS record_count, sum(copies - 1)::BIGINT AS repeat_rows,
       count(*) FILTER (first_load::DATE > aggregated_at + 1) AS late_records,
       sum(bet)::DECIMAL(28,5) AS bet, sum(ggr)::DECIMAL(30,7) AS ggr
FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies, min(loaded_at) AS first_load
      FROM gameplay WHERE aggregated_at IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""
