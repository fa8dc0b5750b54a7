"""Queries that build user features and segments, and run the end-to-end campaign pipeline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playworth.clustering import segments
from playworth.clustering.model_store import ModelStore
from playworth.operators.weekly_export import clean_lines
from playworth.plans import campaign
from playworth.plans.refit import refit_weekly
from playworth.plans.segment import segment_audience, select_audience
from playworth.queries.clusters import NEAREST_SAVED_CENTRE
from playworth.queries.extraction import WEEKLY_USER_THEO_SQL, weekly_user_theo
from playworth.queries.standard import (
    CAMPAIGN,
    MIN_WEEKLY_THEO,
    REPORT_DATE,
    SAVED_CENTROIDS,
    SEED,
    load_gameplay_with_theo,
)
from playworth.sources.scratch import new_scratch_path
from playworth.sources.warehouse import Warehouse


def _parse_number_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


# All rows of the weekly export, with typed columns parsed from the raw strings.
PARSED_LINES_SQL = rf"""
SELECT *, coalesce(trim(theo_win, ' '), '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
              AS theo_missing,
       if(theo_missing, 0, {_parse_number_sql("replace(trim(theo_win, ' '), ',', '')")}) AS theo,
       {_parse_number_sql("trim(days_played, ' ')")} AS days,
       CASE WHEN regexp_full_match(game_week, '\d{{4}}-\d\d-\d\d') AND game_week >= '0001'
            THEN try_cast(game_week AS DATE) END AS week
FROM weekly_export
"""

CLEAN_LINES_SQL = f"""
SELECT line_no, week AS game_week, nullif(ggpass_id, '') AS ggpass_id, nullif(cid, '') AS cid,
       nullif(nickname, '') AS nickname, nullif(brand_id, '') AS brand_id,
       nullif(site_id, '') AS site_id, nullif(top_category, '') AS top_category, theo AS theo_win,
       coalesce(days, 0) AS days_played, if(isfinite(theo / nullif(days, 0)), theo / days, 0) AS adt
FROM ({PARSED_LINES_SQL}) WHERE theo IS NOT NULL
"""


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build averages, totals and attributes for each user who meets the targeting threshold."""
    cleaned_df = clean_lines(Warehouse(spark, data_dir).table("weekly_export"))
    return select_audience(cleaned_df, MIN_WEEKLY_THEO)


USER_FEATURES_SQL = f"""
SELECT ggpass_id, favg(theo_win) AS avg_weekly_theo_win,
       favg(days_played) AS avg_weekly_days_played, favg(adt) AS avg_weekly_adt,
       arg_min(brand_id, line_no) AS brand_id, arg_min(site_id, line_no) AS site_id,
       arg_min(nickname, line_no) AS nickname, arg_min(cid, line_no) AS cid,
       arg_min(top_category, line_no) AS top_category, fsum(theo_win) AS overall_theo_win,
       if(isfinite(overall_theo_win / nullif(fsum(days_played), 0)),
          overall_theo_win / fsum(days_played), 0) AS overall_adt,
       fsum(days_played) AS overall_days_played
FROM ({CLEAN_LINES_SQL}) WHERE ggpass_id IS NOT NULL
GROUP BY ggpass_id HAVING favg(theo_win) >= 10
"""


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, value, frequency and bonus of each segment in the weekly export."""
    audience_df = user_features(spark, data_dir)
    output_dir = new_scratch_path(spark, "segments")
    export_paths = f"{output_dir}/users", f"{output_dir}/summary"
    return segment_audience(audience_df, *export_paths, CAMPAIGN.segmentation).summary


def plan_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the campaign pipeline from raw tables through segments and bonuses to the ROI report."""
    return campaign.plan_campaign(
        Warehouse(spark, data_dir), CAMPAIGN, new_scratch_path(spark, "campaign")
    )


def weekly_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved segments each Monday of the campaign, warm-starting from the previous fit."""
    store = ModelStore(spark, new_scratch_path(spark, "models"), "weekly")
    date_range = CAMPAIGN.scope.kpi_start, REPORT_DATE + timedelta(days=1)
    gameplay_df = load_gameplay_with_theo(spark, data_dir)
    return refit_weekly(
        gameplay_df, store, *date_range, SAVED_CENTROIDS, CAMPAIGN.segmentation
    )


def category_mix_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their share of bets in each game category."""
    gameplay_df = Warehouse(spark, data_dir).table("gameplay")
    return segments.segment_by_category_mix(gameplay_df, clusters=5, seed=SEED)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month user transitions between the saved segments."""
    return segments.compute_segment_migration(
        weekly_user_theo(spark, data_dir), SAVED_CENTROIDS, MIN_WEEKLY_THEO
    )


SEGMENT_MIGRATION_SQL = f"""
WITH means AS (
    SELECT ggpass_id, date_trunc('month', game_week)::DATE AS month, avg(days_played) AS days,
           log10(greatest(avg(theo_win), 0) + 1) AS log_theo, sum(theo_win) < 10 * count(*) AS low
    FROM ({WEEKLY_USER_THEO_SQL}) GROUP BY ALL
), labelled AS (
    SELECT ggpass_id, month, if(low, 'low', 'c' || ({NEAREST_SAVED_CENTRE})) AS segment FROM means
), moves AS (
    SELECT coalesce(b.month, a.month + INTERVAL 1 MONTH)::DATE AS to_month,
           coalesce(a.segment, 'idle') AS from_segment, coalesce(b.segment, 'idle') AS to_segment
    FROM labelled a FULL JOIN labelled b
      ON a.ggpass_id = b.ggpass_id AND a.month + INTERVAL 1 MONTH = b.month
)
SELECT *, count(*) AS user_count FROM moves
WHERE to_month > (SELECT min(month) FROM means) AND to_month <= (SELECT max(month) FROM means)
GROUP BY ALL
"""
