"""Responsible-gaming and bonus compliance checks on gameplay, mailings and user lists."""

from pyspark.sql import DataFrame, SparkSession

from playworth.operators import compliance
from playworth.queries.audience import ELIGIBLE_PLAYERS_SQL, eligible_players
from playworth.queries.extraction import HISTORY_PREDICATE, LINKED_PLAYER_GROUPS_SQL
from playworth.queries.standard import SCOPE
from playworth.sources.warehouse import Warehouse


def play_while_self_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bets accepted from players while they were self-excluded from that brand."""
    warehouse = Warehouse(spark, data_dir)
    return compliance.find_play_while_self_excluded(
        warehouse.table("gameplay"), warehouse.table("accounts")
    )


PLAY_WHILE_SELF_EXCLUDED_SQL = """
WITH instants AS (
    SELECT gp_id, brand_id, updated_at, bool_or(is_self_excluded) AS excluded
    FROM accounts WHERE updated_at IS NOT NULL GROUP BY ALL
)
SELECT g.gp_id, g.brand_id, count(*) AS breach_rows, count(DISTINCT aggregated_at) AS breach_days,
       sum(bet)::DECIMAL(28,5) AS bet, min(aggregated_at) AS first_day,
       max(aggregated_at) AS last_day
FROM gameplay g ASOF JOIN instants i
  ON g.gp_id = i.gp_id AND g.brand_id = i.brand_id AND g.aggregated_at::TIMESTAMP >= i.updated_at
WHERE bet > 0 AND excluded GROUP BY ALL
"""


def scrub_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the uploaded cohort against current contact eligibility rules just before mailing."""
    warehouse = Warehouse(spark, data_dir)
    return compliance.screen_user_list(
        warehouse.table("cohort"),
        warehouse.table("gameplay"),
        eligible_players(spark, data_dir),
    )


SCRUB_COHORT_SQL = f"""
SELECT ggpass_id, count(DISTINCT g.gp_id) AS player_count,
       count(DISTINCT e.gp_id) AS eligible_count,
       CASE WHEN player_count = 0 THEN 'unknown' WHEN eligible_count = player_count THEN 'clear'
            WHEN eligible_count = 0 THEN 'blocked' ELSE 'mixed' END AS verdict
FROM (SELECT DISTINCT ggpass_id FROM cohort WHERE ggpass_id IS NOT NULL)
LEFT JOIN gameplay g USING (ggpass_id)
LEFT JOIN ({ELIGIBLE_PLAYERS_SQL}) e ON e.gp_id = g.gp_id
GROUP BY ggpass_id
"""


def offers_to_self_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past bonus offers sent to users who had a self-excluded player account."""
    tables = Warehouse(spark, data_dir).tables(["bonus_offers", "gameplay", "accounts"])
    return compliance.find_offers_to_self_excluded(**tables)


OFFERS_TO_SELF_EXCLUDED_SQL = """
WITH in_force AS (
    SELECT offer_id, ggpass_id, sent_at::DATE AS send_date, cb_amount,
           redeemed_at IS NOT NULL AS redeemed, gp_id, is_self_excluded
    FROM bonus_offers JOIN (SELECT DISTINCT ggpass_id, gp_id FROM gameplay) USING (ggpass_id)
    JOIN accounts USING (gp_id)
    WHERE coalesce(NOT is_control, cb_amount > 0 OR redeemed) AND updated_at <= sent_at::DATE
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY offer_id, gp_id, brand_id)
)
SELECT * EXCLUDE (gp_id, is_self_excluded), count(DISTINCT gp_id) AS excluded_players
FROM in_force WHERE is_self_excluded GROUP BY ALL
"""


def repeated_bonus_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of linked players that redeemed more than one bonus from the same mailing."""
    tables = Warehouse(spark, data_dir).tables(["bonus_offers", "gameplay"])
    return compliance.find_repeated_bonus_claims(**tables, since=SCOPE.history_start)


REPEATED_BONUS_CLAIMS_SQL = f"""
WITH user_groups AS (
    SELECT DISTINCT ggpass_id, group_id, group_size
    FROM gameplay JOIN ({LINKED_PLAYER_GROUPS_SQL}) USING (gp_id)
    WHERE {HISTORY_PREDICATE} AND ggpass_id <> ''
)
SELECT sent_at::DATE AS send_date, group_id, coalesce(max(group_size), 0) AS group_size,
       min(ggpass_id) AS first_user, count(*) AS claims,
       count(DISTINCT ggpass_id) AS claiming_users, sum(cash_paid)::DECIMAL(22,2) AS cash_paid
FROM bonus_offers LEFT JOIN user_groups USING (ggpass_id)
WHERE sent_at IS NOT NULL AND ggpass_id <> '' AND redeemed_at IS NOT NULL
GROUP BY send_date, group_id, if(group_id IS NULL, ggpass_id, NULL) HAVING count(*) > 1
"""
