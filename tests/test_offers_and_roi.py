"""Tests for offer assignment, holdout groups and ROI projection."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from playworth.config import Assumptions
from playworth.operators.experiments import assign_holdout
from playworth.operators.offers import assign_offers
from playworth.operators.roi import compute_campaign_roi, bootstrap_roi_interval
from playworth.sources.schemas import COHORT, PRICED_USERS
from playworth.sources.warehouse import Warehouse
from tests.helpers import make_df, collect_sorted

# Example campaign of 751 users: (size, mean weekly theo, mean weekly days played) per cluster.
EXAMPLE_CLUSTERS = [
    (290, 37.83415115091096, 1.0904597701149426),
    (233, 159.68388176632308, 1.9552728387492335),
    (161, 242.53861518397662, 3.1338065661047025),
    (67, 795.9879734868547, 4.820398009950249),
]


def compute_roi_report(spark, users, assumptions=Assumptions()):
    return compute_campaign_roi(
        make_df(spark, users, **PRICED_USERS), "test", assumptions
    ).first()


def test_example_campaign_offers_and_roi(spark):
    users = [
        (f"{cluster}-{user}", None, -cluster, None, theo, days, None, None, None)
        for cluster, (size, theo, days) in enumerate(EXAMPLE_CLUSTERS)
        for user in range(size)
    ]
    offers_df = assign_offers(make_df(spark, users, **COHORT).drop("cb_amount"))
    bonuses_df = offers_df.select("cluster_rank", "offer_amount").distinct()
    assert collect_sorted(bonuses_df) == [(1, 10), (2, 20), (3, 30), (4, 80)]

    roi_df = compute_campaign_roi(
        offers_df.withColumnRenamed("offer_amount", "cb_amount"), "Actives"
    )
    assert roi_df.first().asDict() == {
        "cohort_type": "Actives",
        "num_targeted_players": 751,
        "redemption_rate": 0.3,
        "responding_users": 225,
        "adt_per_player": 87.89,
        "avg_days_played_per_week": 2.13,
        "avg_total_theo_per_player_week": 187.16,
        "total_theo_expected": 42167,
        "avg_offer_amount": 23.64,
        "cash_conversion_factor": 0.55,
        "incremental_lift_days": 1,
        "num_players_increasing_days": 225,
        "lift_in_days_played": 225,
        "incremental_lift_total_theo": 19801,
        "redeemed_offer_amount_cost": 2929,
        "lift_net_theo": 16872,
        "roi_pct": 5.76,
    }


def test_zero_days_played_gives_cost_but_null_roi(spark):
    row = compute_roi_report(spark, [("u", 100, 50.0, 0.0)])
    assert (row.adt_per_player, row.lift_net_theo, row.roi_pct) == (None, None, None)
    assert row.redeemed_offer_amount_cost == 17


def test_roi_is_null_when_offer_cost_is_zero(spark):
    row = compute_roi_report(spark, [("u", 0, 50.0, 1.0)])
    assert (row.redeemed_offer_amount_cost, row.roi_pct) == (0, None)


def test_duplicate_user_is_counted_once_but_both_rows_are_averaged(spark):
    row = compute_roi_report(spark, [("u", 10, 10.0, 1.0), ("u", 10, 30.0, 1.0)])
    assert (row.num_targeted_players, row.avg_total_theo_per_player_week) == (1, 20)


def test_extra_days_scale_lift_but_not_player_count(spark):
    row = compute_roi_report(
        spark,
        [(str(user), 10, 40.0, 2.0) for user in range(10)],
        Assumptions(0.5, 1, 3),
    )
    assert (row.num_players_increasing_days, row.lift_in_days_played) == (5, 15)
    assert (row.incremental_lift_total_theo, row.roi_pct) == (300, 5)


@pytest.mark.parametrize("size", [50, 60, 6000])
def test_confidence_interval_matches_numpy_bootstrap(spark, size):
    rng = np.random.default_rng(size)
    values = np.c_[
        rng.choice([5, 15, 125], size),
        rng.lognormal(4, 1.6, size),
        rng.uniform(1, 5, size),
    ]
    rows = [
        (None, i, None, int(bonus), theo, days, None, None, None)
        for i, (bonus, theo, days) in enumerate(values)
    ]
    users_df = make_df(spark, [*rows, {"row_no": -1, "cb_amount": 5}], **COHORT)

    def compute_roi(sample):
        bonus, theo, days = sample.mean(axis=0)
        return theo / days / (0.55 * bonus) - 1

    bootstrap_rois = np.array(
        [compute_roi(values[rng.integers(size, size=size)]) for _ in range(4000)]
    )
    interval = bootstrap_roi_interval(users_df, seed=1).first()
    assert (interval.row_count, interval.roi) == (
        size,
        pytest.approx(compute_roi(values)),
    )
    assert (bootstrap_rois < interval.roi_low).mean() == pytest.approx(0.025, abs=0.015)
    assert (bootstrap_rois < interval.roi_high).mean() == pytest.approx(
        0.975, abs=0.015
    )
    assert bootstrap_roi_interval(users_df.repartition(7), seed=1).first() == interval


def test_confidence_interval_is_null_for_empty_input(spark):
    interval_df = bootstrap_roi_interval(make_df(spark, [], **COHORT), seed=1)
    assert collect_sorted(interval_df) == [(0, None, None, None)]


@pytest.mark.usefixtures("spread_out")
def test_holdout_is_exactly_stratified_deterministic_and_unbiased(spark, sample_dir):
    users_df = Warehouse(spark, sample_dir).table("cohort")
    tier_by_user = {
        user: tier
        for _, user, tier in collect_sorted(users_df, "row_no", "ggpass_id", "cluster")[
            ::-1
        ]
    }
    tier_by_user.pop(None, None)
    control_share = Fraction(1, 10)
    assignments = collect_sorted(assign_holdout(users_df, control_share, seed=1))

    assert {user: tier for user, tier, _ in assignments} == tier_by_user
    control_counts = Counter(tier for _, tier, is_control in assignments if is_control)
    assert control_counts == Counter(
        {tier: size // 10 for tier, size in Counter(tier_by_user.values()).items()}
    )
    positions = [
        index / len(assignments)
        for index, (_, _, is_control) in enumerate(assignments)
        if is_control
    ]
    assert np.mean(positions) == pytest.approx(0.5, abs=0.1)
    assert (
        collect_sorted(assign_holdout(users_df.repartition(5), control_share, seed=1))
        == assignments
    )
    assert (
        collect_sorted(assign_holdout(users_df, control_share, seed=2)) != assignments
    )
