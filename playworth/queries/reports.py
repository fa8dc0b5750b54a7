"""Management reports over all gameplay."""

from pyspark.sql import DataFrame, SparkSession

from playworth.operators import reports, sketches
from playworth.queries.extraction import MONEY_TOTALS, VALUED_PLAY_SQL, weekly_user_theo
from playworth.queries.standard import load_gameplay_with_theo
from playworth.sources.scratch import new_scratch_path
from playworth.sources.warehouse import Warehouse, write_table


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly monetary KPIs and active users by brand and site.

    Includes subtotals and a grand total.
    """
    return reports.build_kpi_rollup(load_gameplay_with_theo(spark, data_dir))


KPI_ROLLUP_SQL = f"""
SELECT ['site', 'brand', 'week', 'total'][1 + bit_count(grouping(game_week, brand_id, site_id))]
           AS grain,
       game_week, brand_id, site_id, {MONEY_TOTALS}, count(DISTINCT ggpass_id) AS active_users
FROM ({VALUED_PLAY_SQL}) WHERE aggregated_at IS NOT NULL
GROUP BY ROLLUP (game_week, brand_id, site_id) HAVING count(*) > 0
"""


def game_hold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's actual revenue with its theoretical win, and report its RTP source."""
    warehouse = Warehouse(spark, data_dir)
    return reports.build_game_hold_report(
        warehouse.table("gameplay"), warehouse.table("game_rtp")
    )


GAME_HOLD_SQL = f"""
SELECT game_type,
       CASE WHEN rtp IS NOT NULL THEN 'listed' WHEN game_code IS NOT NULL THEN 'null_rate'
            ELSE 'unlisted' END AS rtp_source,
       count(DISTINCT gp_id) AS player_count, {MONEY_TOTALS},
       sum(ggr)::DOUBLE / nullif(sum(bet), 0) AS actual_hold,
       sum(theo)::DOUBLE / nullif(sum(bet), 0) AS theo_hold
FROM ({VALUED_PLAY_SQL}) WHERE bet IS NOT NULL AND ggr IS NOT NULL GROUP BY ALL
"""


def theo_at_historic_rtp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare theoretical win at point-in-time and latest RTP rates, by week and provider."""
    warehouse = Warehouse(spark, data_dir)
    return reports.compute_theo_at_historic_rtp(
        warehouse.table("gameplay"), warehouse.table("game_rtp")
    )


THEO_AT_HISTORIC_RTP_SQL = f"""
WITH instants AS (
    SELECT game_code, updated_at, min(g.game_rtp) AS historic
    FROM game_rtp g WHERE updated_at IS NOT NULL GROUP BY ALL
)
SELECT game_week, general_game_type AS provider, count(*) AS row_count,
       count(*) FILTER (coalesce(historic, 0.96) <> coalesce(rtp, 0.96)) AS changed_rows,
       sum(bet::DECIMAL(28,5) * (1 - coalesce(historic, 0.96)))::DECIMAL(36,9) AS theo_historic,
       sum(theo)::DECIMAL(36,9) AS theo_latest
FROM ({VALUED_PLAY_SQL}) v ASOF LEFT JOIN instants i
  ON v.game_type = i.game_code AND v.aggregated_at::TIMESTAMP >= i.updated_at
WHERE aggregated_at IS NOT NULL AND bet IS NOT NULL GROUP BY ALL
"""


def top_users_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by theoretical win for each site and week."""
    return reports.get_top_users_per_site(
        load_gameplay_with_theo(spark, data_dir), top=10
    )


TOP_USERS_PER_SITE_SQL = f"""
SELECT game_week, site_id,
       row_number() OVER (board ORDER BY sum(theo) DESC, ggpass_id)::INTEGER AS site_rank,
       ggpass_id, sum(theo)::DECIMAL(36,9) AS theo_win,
       sum(theo)::DOUBLE / sum(sum(theo)) OVER board AS share
FROM ({VALUED_PLAY_SQL})
WHERE game_week IS NOT NULL AND site_id IS NOT NULL AND ggpass_id IS NOT NULL
GROUP BY game_week, site_id, ggpass_id HAVING sum(theo) > 0
WINDOW board AS (PARTITION BY game_week, site_id) QUALIFY site_rank <= 10
"""


def theo_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute theoretical win and its cumulative share by user percentile, highest value first."""
    return reports.compute_theo_concentration(load_gameplay_with_theo(spark, data_dir))


THEO_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT sum(theo) AS total,
           1 + (row_number() OVER (ORDER BY sum(theo) DESC, ggpass_id) - 1) * 100
               // count(*) OVER () AS place
    FROM ({VALUED_PLAY_SQL}) WHERE ggpass_id IS NOT NULL GROUP BY ggpass_id HAVING sum(theo) > 0
)
SELECT place::INTEGER AS bucket, count(*) AS user_count, sum(total)::DECIMAL(36,9) AS theo_win,
       min(total)::DECIMAL(36,9) AS min_theo,
       (sum(sum(total)) OVER (ORDER BY place))::DOUBLE / sum(sum(total)) OVER () AS cumulative_share
FROM ranked GROUP BY place
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each week's new users in each subsequent week."""
    return reports.compute_weekly_retention(
        Warehouse(spark, data_dir).table("gameplay")
    )


WEEKLY_RETENTION_SQL = """
WITH stakes AS (
    SELECT ggpass_id, date_trunc('week', aggregated_at)::DATE AS game_week
    FROM gameplay WHERE bet > 0 AND aggregated_at IS NOT NULL AND ggpass_id IS NOT NULL
), starts AS (
    SELECT ggpass_id, min(game_week) AS first_week,
           count(*) OVER (PARTITION BY min(game_week)) AS starters
    FROM stakes GROUP BY ggpass_id
)
SELECT first_week, ((game_week - first_week) // 7)::INTEGER AS weeks_since, starters,
       count(DISTINCT ggpass_id) AS active_users, active_users / starters AS retention
FROM stakes JOIN starts USING (ggpass_id) GROUP BY first_week, game_week, starters
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users by provider and week from a persisted table of sketches."""
    sketches_df = sketches.build_user_sketches(
        Warehouse(spark, data_dir).table("gameplay")
    )
    return sketches.estimate_active_users(
        write_table(sketches_df, new_scratch_path(spark, "user-sketches"))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of users' theoretical win to monitor the long tail."""
    return sketches.estimate_weekly_value_quantiles(
        weekly_user_theo(spark, data_dir), (10, 25, 50, 75, 90, 99)
    )
