"""Queries that publish, price, summarise and split the uploaded cohort."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from playworth.operators import offers
from playworth.plans.publish import export_holdout, export_user_list, publish_user_list
from playworth.queries.clusters import LABELLED_COHORT_SQL
from playworth.queries.standard import SEED, load_clustered_cohort
from playworth.sources.scratch import new_scratch_path
from playworth.sources.warehouse import Warehouse

# The uploaded cohort plus its two weekly averages with non-finite values replaced by null.
SANITIZED_COHORT_SQL = """
SELECT *, CASE WHEN isfinite(avg_weekly_theo_win) THEN avg_weekly_theo_win END AS theo,
       CASE WHEN isfinite(avg_weekly_days_played) THEN avg_weekly_days_played END AS days
FROM cohort
"""


def publish_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cohort's CSV export twice and return the campaign table, one row per user.

    Uploads can be retried, so publishing is idempotent: the second run leaves the table unchanged.
    """
    output_dir = new_scratch_path(spark, "cohort")
    export_path, table_path, quarantine_path = (
        f"{output_dir}/{name}" for name in ("export", "table", "quarantine")
    )
    export_user_list(Warehouse(spark, data_dir).table("cohort"), export_path)
    publish_user_list(spark, export_path, table_path, quarantine_path)
    return publish_user_list(spark, export_path, table_path, quarantine_path)


PUBLISHED_COHORT_SQL = """
SELECT DISTINCT ON (ggpass_id) ggpass_id, row_no, cluster, cb_amount, avg_weekly_theo_win,
       avg_weekly_days_played, nullif(brand_id, '') AS brand_id, nullif(site_id, '') AS site_id,
       nullif(top_category, '') AS top_category
FROM cohort WHERE ggpass_id <> '' ORDER BY row_no
"""


def assign_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the manually assigned tiers by value and assign each user their tier's bonus."""
    offers_df = offers.assign_offers(Warehouse(spark, data_dir).table("cohort"))
    return offers_df.select(
        "row_no", "ggpass_id", "cluster_rank", "cluster_mean", "offer_amount"
    )


ASSIGN_OFFERS_SQL = f"""
SELECT row_no, ggpass_id,
       dense_rank() OVER (ORDER BY cluster_mean, cluster)::INTEGER AS cluster_rank,
       cluster_mean, 10 * ceil(cluster_mean / 100)::BIGINT AS offer_amount
FROM (SELECT *, favg(theo) OVER (PARTITION BY cluster) AS cluster_mean
      FROM ({SANITIZED_COHORT_SQL}) WHERE cluster IS NOT NULL AND theo IS NOT NULL)
"""


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact value and frequency statistics, including medians, for each manual tier."""
    return offers.cluster_summary(Warehouse(spark, data_dir).table("cohort"))


CLUSTER_SUMMARY_SQL = f"""
SELECT cluster, avg(theo) AS avg_weekly_theo_win_mean, median(theo) AS avg_weekly_theo_win_median,
       min(theo) AS avg_weekly_theo_win_min, max(theo) AS avg_weekly_theo_win_max,
       count(theo) AS user_count, avg(days) AS avg_weekly_days_played_mean,
       median(days) AS avg_weekly_days_played_median, max(cb_amount) AS cb_amount,
       min(days) AS avg_weekly_days_played_min, max(days) AS avg_weekly_days_played_max
FROM ({SANITIZED_COHORT_SQL}) WHERE cluster IS NOT NULL GROUP BY cluster
"""


def offer_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manual, flat, per-segment and per-user bonuses by cost and fit to user value."""
    return offers.compare_policies(load_clustered_cohort(spark, data_dir))


OFFER_POLICY_COMPARISON_SQL = f"""
WITH priced AS (
    SELECT avg_weekly_theo_win AS theo,
           [coalesce(cb_amount, 0), 10 * ceil(favg(theo) OVER () / 100),
            10 * ceil(favg(theo) OVER (PARTITION BY cluster) / 100),
            10 * ceil(theo / 100)] AS offers
    FROM ({LABELLED_COHORT_SQL})
)
SELECT policy, sum(offer)::BIGINT AS total_bonus, sum(offer) * 0.30 * 0.55 AS expected_cost,
       avg(abs(offer - theo / 10)) AS mean_gap, count(*) FILTER (offer > offers[4]) AS overpaid,
       count(*) FILTER (offer < offers[4]) AS underpaid
FROM (SELECT *, unnest(['manual', 'flat', 'segment', 'individual']) AS policy,
             unnest(offers) AS offer FROM priced)
GROUP BY policy
"""


def budgeted_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select users by descending expected return within a budget of 25% of total bonuses."""
    return offers.select_audience_within_budget(
        Warehouse(spark, data_dir).table("cohort"), budget_share=0.25
    )


BUDGETED_AUDIENCE_SQL = f"""
WITH candidates AS (
    SELECT DISTINCT ON (ggpass_id) *, theo / days AS adt, adt / cb_amount AS score
    FROM ({SANITIZED_COHORT_SQL})
    WHERE ggpass_id IS NOT NULL AND cb_amount > 0 AND theo > 0 AND days > 0 ORDER BY row_no
)
SELECT ggpass_id, row_number() OVER best_first AS priority, cb_amount, adt, score,
       (sum(cb_amount) OVER best_first)::BIGINT AS running_bonus
FROM candidates WINDOW best_first AS (ORDER BY score DESC, row_no)
QUALIFY 4 * running_bonus <= sum(cb_amount) OVER ()
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 10% of each tier as a control group, so lift can be measured later."""
    cohort_df = Warehouse(spark, data_dir).table("cohort")
    return export_holdout(
        cohort_df, new_scratch_path(spark, "holdout"), Fraction(1, 10), SEED
    )
