"""Queries for projected campaign ROI and the measured results of past mailings."""

from pyspark.sql import DataFrame, SparkSession

from playworth.operators import experiments, roi, trials
from playworth.plans.project import run_projection
from playworth.queries.extraction import VALUED_PLAY_SQL
from playworth.queries.offers import SANITIZED_COHORT_SQL
from playworth.queries.standard import CAMPAIGN, SEED, load_gameplay_with_theo
from playworth.sources.scratch import new_scratch_path
from playworth.sources.warehouse import Warehouse

_ROI_INPUT_EXPRS = """count(DISTINCT ggpass_id) AS targeted_users,
    sum(theo) / nullif(sum(days), 0) AS pooled_adt, avg(cb_amount) AS avg_offer_amount"""
_NET_RETURN_EXPRS = (
    "gross_lift - offer_cost AS net_lift, net_lift / nullif(offer_cost, 0) AS roi"
)


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the projection job, writing the uploaded cohort's reach, cost, lift and ROI to CSV."""
    cohort_path = Warehouse(spark, data_dir).location("cohort")
    return run_projection(
        spark, cohort_path, CAMPAIGN.label, new_scratch_path(spark, "roi-report")
    )


def _rounded_sql(**column_specs: tuple[str, int]) -> str:
    return ", ".join(
        f"round(({expr})::DECIMAL(38,11), {scale})::{'DOUBLE' if scale else 'BIGINT'} AS {alias}"
        for alias, (expr, scale) in column_specs.items()
    )


_REACH_AND_VALUE = _rounded_sql(
    responding_users=("responders", 0),
    adt_per_player=("pooled_adt", 2),
    avg_days_played_per_week=("mean_days", 2),
    avg_total_theo_per_player_week=("mean_theo", 2),
    total_theo_expected=("responders * mean_theo", 0),
    avg_offer_amount=("avg_offer_amount", 2),
)
_LIFT_AND_COST = _rounded_sql(
    num_players_increasing_days=("responders", 0),
    lift_in_days_played=("responders", 0),
    incremental_lift_total_theo=("gross_lift", 0),
    redeemed_offer_amount_cost=("offer_cost", 0),
    lift_net_theo=("net_lift", 0),
    roi_pct=("roi", 2),
)
CAMPAIGN_ROI_SQL = f"""
SELECT '{CAMPAIGN.label}' AS cohort_type, targeted_users AS num_targeted_players,
       0.30::DOUBLE AS redemption_rate, {_REACH_AND_VALUE}, 0.55::DOUBLE AS cash_conversion_factor,
       1::DOUBLE AS incremental_lift_days, {_LIFT_AND_COST}
FROM (SELECT {_ROI_INPUT_EXPRS}, avg(theo) AS mean_theo, avg(days) AS mean_days,
             0.30 * targeted_users AS responders, responders * pooled_adt AS gross_lift,
             responders * avg_offer_amount * 0.55 AS offer_cost, {_NET_RETURN_EXPRS}
      FROM ({SANITIZED_COHORT_SQL}))
"""


def roi_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute projected cost, lift and ROI for each tier of the uploaded cohort."""
    return roi.compute_roi_by_group(
        Warehouse(spark, data_dir).table("cohort"), ["cluster"]
    )


ROI_BY_CLUSTER_SQL = f"""
SELECT cluster, {_ROI_INPUT_EXPRS}, 0.30 * targeted_users * pooled_adt AS gross_lift,
       0.30 * targeted_users * avg_offer_amount * 0.55 AS offer_cost, {_NET_RETURN_EXPRS}
FROM ({SANITIZED_COHORT_SQL}) GROUP BY cluster
"""


def roi_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI over a grid of assumptions, with the extra days of play needed to break even."""
    return roi.compute_roi_sensitivity(
        Warehouse(spark, data_dir).table("cohort"),
        redemption_pcts=(10, 20, 30, 40, 50),
        conversion_pcts=(40, 55, 70),
        lift_days_pcts=(25, 50, 100, 200),
    )


ROI_SENSITIVITY_SQL = f"""
SELECT r AS redemption_pct, c AS conversion_pct, d AS lift_days_pct,
       targeted_users * r / 100 * d / 100 * pooled_adt AS gross_lift,
       targeted_users * r / 100 * avg_offer_amount * c / 100 AS offer_cost, {_NET_RETURN_EXPRS},
       avg_offer_amount * c / 100 / nullif(pooled_adt, 0) AS break_even_days
FROM (SELECT {_ROI_INPUT_EXPRS} FROM ({SANITIZED_COHORT_SQL})), unnest([10, 20, 30, 40, 50]) redemptions(r),
     unnest([40, 55, 70]) conversions(c), unnest([25, 50, 100, 200]) lifts(d)
"""


def roi_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for projected ROI by resampling the cohort."""
    return roi.bootstrap_roi_interval(Warehouse(spark, data_dir).table("cohort"), SEED)


def observed_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute redemption and cash conversion rates of past mailings, by bonus size and overall."""
    return experiments.compute_conversion_rates(
        Warehouse(spark, data_dir).table("bonus_offers")
    )


OBSERVED_CONVERSION_RATES_SQL = """
SELECT cb_amount, count(*) AS offers, count(redeemed_at) AS redeemed,
       count(*) FILTER (won) AS cashed, redeemed / nullif(offers, 0) AS redemption_rate,
       cashed / nullif(redeemed, 0) AS success_rate,
       (sum(cash_paid) FILTER (won))::DOUBLE / sum(cb_amount) FILTER (won) AS premium,
       coalesce(sum(cash_paid) FILTER (won), 0)::DOUBLE
           / sum(cb_amount) FILTER (redeemed_at IS NOT NULL) AS cash_conversion_factor
FROM (SELECT *, redeemed_at IS NOT NULL AND cash_paid > 0 AS won FROM bonus_offers)
WHERE NOT is_control AND cb_amount > 0 GROUP BY ROLLUP (cb_amount)
"""


def measured_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each mailing's lift in days played and theoretical win over its control group."""
    offers_df = Warehouse(spark, data_dir).table("bonus_offers")
    return experiments.measure_lift(offers_df, load_gameplay_with_theo(spark, data_dir))


_PLAY_CHANGES_CTE = f"""
WITH changes AS (
    SELECT sent_at::DATE AS send_date, is_control, redeemed_at IS NOT NULL AS redeemed, cash_paid,
           cb_amount, count(DISTINCT aggregated_at) FILTER (aggregated_at >= sent_at::DATE)
               - count(DISTINCT aggregated_at) FILTER (aggregated_at < sent_at::DATE) AS days,
           coalesce(sum(if(aggregated_at >= sent_at::DATE, theo, -theo)), 0) AS theo
    FROM bonus_offers o LEFT JOIN ({VALUED_PLAY_SQL}) v
      ON v.ggpass_id = o.ggpass_id AND aggregated_at BETWEEN sent_at::DATE - 7 AND sent_at::DATE + 6
    WHERE o.ggpass_id IS NOT NULL AND sent_at IS NOT NULL AND is_control IS NOT NULL
    GROUP BY offer_id, sent_at, is_control, redeemed_at, cash_paid, cb_amount
)"""

MEASURED_LIFT_SQL = f"""{_PLAY_CHANGES_CTE}
SELECT send_date, count(*) FILTER (NOT is_control) AS treated_offers,
       count(*) FILTER (is_control) AS control_offers,
       avg(days) FILTER (NOT is_control) - avg(days) FILTER (is_control) AS lift_days,
       avg(theo) FILTER (NOT is_control) - avg(theo) FILTER (is_control) AS lift_theo,
       lift_days / nullif(avg(redeemed::INTEGER) FILTER (NOT is_control), 0)
           AS lift_days_per_responder
FROM changes GROUP BY send_date
"""


def realised_mailing_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realised ROI of each past mailing, for comparison with the projection."""
    offers_df = Warehouse(spark, data_dir).table("bonus_offers")
    return experiments.compute_realised_roi(
        offers_df, load_gameplay_with_theo(spark, data_dir)
    )


REALISED_ROI_SQL = f"""{_PLAY_CHANGES_CTE}
SELECT send_date, count(*) FILTER (NOT is_control) AS treated_offers,
       treated_offers * (avg(theo) FILTER (NOT is_control) - avg(theo) FILTER (is_control))
           AS gross_lift,
       treated_offers * sqrt(var_samp(theo) FILTER (NOT is_control) / treated_offers
                             + var_samp(theo) FILTER (is_control) / count(*) FILTER (is_control))
           AS gross_lift_error,
       count(*) FILTER (claimed AND cash_paid IS NULL) AS unsettled_claims,
       coalesce(sum(cash_paid) FILTER (NOT is_control), 0)::DOUBLE
           + coalesce(sum(cb_amount) FILTER (claimed AND cash_paid IS NULL), 0)
           * coalesce((sum(cash_paid) FILTER (settled))::DOUBLE
                      / nullif(sum(cb_amount) FILTER (settled), 0), 0.55) AS offer_cost, {_NET_RETURN_EXPRS}
FROM (SELECT *, redeemed AND NOT is_control AS claimed,
             claimed AND cash_paid IS NOT NULL AND cb_amount IS NOT NULL AS settled FROM changes)
GROUP BY send_date
"""


def bonus_size_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uplift of each bonus size per user value band in the randomised trials."""
    trials_df = Warehouse(spark, data_dir).table("bonus_trials")
    return trials.compute_bonus_size_returns(
        trials_df, load_gameplay_with_theo(spark, data_dir)
    )


BONUS_SIZE_RETURNS_SQL = f"""
WITH known AS (
    SELECT *, (SELECT sum(theo) FROM ({VALUED_PLAY_SQL}) v WHERE v.ggpass_id = t.ggpass_id
               AND aggregated_at BETWEEN sent_at::DATE - 28 AND sent_at::DATE - 1) AS past
    FROM bonus_trials t WHERE COLUMNS(*) IS NOT NULL
), arms AS (
    SELECT CASE WHEN past >= 4000 THEN 1000 WHEN past >= 400 THEN 100 WHEN past >= 40 THEN 10
                ELSE 0 END AS value_band,
           cb_amount, count(*) AS trials, avg(days_played) AS days, avg(theo_win) AS theo,
           avg(theo_win - cash_paid) AS net, var_samp(theo_win - cash_paid) / count(*) AS variance
    FROM known GROUP BY value_band, cb_amount
)
SELECT a.value_band, a.cb_amount, a.trials, a.days - c.days AS extra_days,
       a.theo - c.theo AS extra_theo, a.net - c.net AS net_uplift,
       sqrt(a.variance + c.variance) AS net_uplift_error,
       (net_uplift > 0) IS TRUE AND row_number() OVER best_first = 1 AS is_best
FROM arms a LEFT JOIN arms c ON c.value_band = a.value_band AND c.cb_amount = 0
WHERE a.cb_amount <> 0
WINDOW best_first AS (PARTITION BY a.value_band ORDER BY a.net DESC, a.cb_amount)
"""
