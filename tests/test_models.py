"""Tests for the predictive models: holdout metrics, future data leakage and degenerate input."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from playworth.functions.dates import timestamp_ntz_literal
from playworth.models import outlook, redemption
from playworth.models.habits import compute_activity_features
from playworth.models.quality import evaluate_forecast, evaluate_ranking
from playworth.models.scorecard import Scorecard
from playworth.models.uplift import (
    select_best_offers,
    get_completed_offers,
    evaluate_holdout_uplift,
)
from playworth.operators.play import with_theo
from playworth.queries import predictions
from playworth.queries.extraction import VALUED_PLAY_SQL
from playworth.queries.predictions import HORIZON_DAYS, OFFER_CUTOFF, PREDICTION_DATE
from playworth.queries.standard import load_gameplay_with_theo
from playworth.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql, make_df, collect_sorted
from tests.warehouses import make_table_dfs, make_gameplay_row

ACTIVE_USERS_SQL = f"""
SELECT ggpass_id, NOT bool_or(later) AS lapsed,
       greatest(sum(theo) FILTER (later), 0)::DECIMAL(36,9) AS actual_theo
FROM (SELECT *, aggregated_at BETWEEN '2026-01-05' AND '2026-02-01' AS later
      FROM ({VALUED_PLAY_SQL}))
WHERE ggpass_id IS NOT NULL
GROUP BY ggpass_id HAVING bool_or(aggregated_at BETWEEN '2025-12-08' AND '2026-01-04')
"""


def assert_ranking_quality(scored_df, label_col, min_auc):
    labels, probabilities = map(
        np.array, zip(*collect_sorted(scored_df, label_col, "probability"), strict=True)
    )
    auc = (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2
    assert auc >= min_auc
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.1)
    expected_metrics = (len(probabilities), auc, probabilities.mean(), labels.mean())
    assert evaluate_ranking(scored_df, label_col) == pytest.approx(
        expected_metrics, abs=1e-9
    )


def test_redemption_propensity_on_offers_after_cutoff(spark, sample_dir):
    scored_df = predictions.redemption_propensity(spark, sample_dir)
    holdout_offers_sql = """
        SELECT offer_id, ggpass_id, redeemed_at IS NOT NULL AS redeemed FROM bonus_offers
        WHERE NOT is_control AND ggpass_id IS NOT NULL AND sent_at >= '2026-01-01'
    """
    assert_matches_sql(scored_df.drop("probability"), holdout_offers_sql, sample_dir)
    assert_ranking_quality(scored_df, "redeemed", 0.72)


def test_saved_model_scores_mailing_without_labels_or_future_gameplay(
    spark, sample_dir, tmp_path
):
    offers_df, gameplay_df = (
        Warehouse(spark, sample_dir).tables(["bonus_offers", "gameplay"]).values()
    )
    _, scored_df = redemption.predict_redemption_propensity(
        offers_df, gameplay_df, OFFER_CUTOFF
    )

    send_date = date(2026, 1, 5)
    past_gameplay_df = gameplay_df.where(F.col("aggregated_at") < send_date)
    past_offers_df = offers_df.where(
        F.col("sent_at") < timestamp_ntz_literal(datetime(2026, 1, 1))
    )
    model, _ = redemption.predict_redemption_propensity(
        past_offers_df, past_gameplay_df, OFFER_CUTOFF
    )
    model.save(spark, f"{tmp_path}/model.json")
    mailing_df = offers_df.where(
        (F.col("sent_at").cast("date") == send_date) & ~F.col("is_control")
    )
    features_df = redemption.build_offer_features(
        mailing_df.withColumn("redeemed_at", F.lit(None)), past_gameplay_df
    )
    rescored_df = redemption.score_offers(
        features_df, Scorecard.load(spark, f"{tmp_path}/model.json")
    )

    probabilities = collect_sorted(rescored_df, "offer_id", "probability")
    assert probabilities and set(probabilities) <= set(
        collect_sorted(scored_df, "offer_id", "probability")
    )


def test_lapse_risk(spark, sample_dir):
    scored_df = predictions.lapse_risk(spark, sample_dir)
    assert_matches_sql(
        scored_df.drop("probability"),
        f"SELECT ggpass_id, lapsed FROM ({ACTIVE_USERS_SQL})",
        sample_dir,
    )
    assert_ranking_quality(scored_df, "lapsed", 0.68)

    past_gameplay_df = (
        Warehouse(spark, sample_dir)
        .table("gameplay")
        .where(F.col("aggregated_at") < PREDICTION_DATE)
    )
    rescored_df = outlook.predict_lapse_risk(
        past_gameplay_df.repartition(5), PREDICTION_DATE, HORIZON_DAYS
    )
    assert collect_sorted(rescored_df.drop("lapsed")) == collect_sorted(
        scored_df.drop("lapsed")
    )


def test_theo_forecast(spark, sample_dir):
    scored_df = predictions.theo_forecast(spark, sample_dir)
    actuals_sql = f"SELECT ggpass_id, actual_theo FROM ({ACTIVE_USERS_SQL})"
    assert_matches_sql(scored_df.drop("predicted_theo"), actuals_sql, sample_dir)
    actual, predicted = np.log10(
        np.array(collect_sorted(scored_df.drop("ggpass_id")), float) + 1
    ).T
    unexplained_share = ((predicted - actual) ** 2).mean() / actual.var()
    assert unexplained_share <= 0.7
    log_cols = [F.log10(F.col(name) + 1) for name in ("actual_theo", "predicted_theo")]
    assert evaluate_forecast(scored_df, *log_cols).unexplained_share == pytest.approx(
        unexplained_share
    )

    past_gameplay_df = load_gameplay_with_theo(spark, sample_dir).where(
        F.col("aggregated_at") < PREDICTION_DATE
    )
    rescored_df = outlook.forecast_theo(
        past_gameplay_df.repartition(5), PREDICTION_DATE, HORIZON_DAYS
    )
    assert collect_sorted(rescored_df.drop("actual_theo")) == collect_sorted(
        scored_df.drop("actual_theo")
    )


@pytest.mark.parametrize("days_per_redemption", [0, 2])
def test_uplift_recovers_simulated_effect_despite_confounding_by_activity(
    spark, days_per_redemption
):
    rng = random.Random(1)
    sent_at = datetime(2026, 1, 5, 8)
    gameplay_rows, offer_rows = [], []
    for user in range(2000):
        baseline_days = rng.choice([1, 4])
        bet = 10 if user % 2 else 10_000
        is_control = rng.random() < 0.25
        bonus = 0 if is_control else 50 if rng.random() < baseline_days / 5 else 5
        redeemed = rng.random() < {0: 0, 5: 0.2, 50: 0.7}[bonus]
        redemption_fields = (sent_at, Decimal(bonus) / 2) if redeemed else (None, None)
        offer_rows.append(
            (user, f"u-{user}", sent_at, is_control, bonus, *redemption_fields)
        )
        for offset in range(
            -baseline_days, baseline_days + days_per_redemption * redeemed
        ):
            gameplay_rows.append(
                make_gameplay_row(
                    str(sent_at.date() + timedelta(days=offset)), user, bet
                )
            )
    tables = make_table_dfs(
        spark, {"gameplay": gameplay_rows, "bonus_offers": offer_rows, "game_rtp": []}
    )
    theo_df = with_theo(tables["gameplay"], tables["game_rtp"])
    completed_offers_df = get_completed_offers(
        tables["bonus_offers"], theo_df, date(2026, 1, 12)
    )
    recommendations = select_best_offers(
        completed_offers_df, theo_df, date(2026, 1, 12)
    ).toPandas()

    assert len(recommendations) == 2000
    assert (recommendations.net_uplift >= 0).all()
    offered = recommendations[recommendations.cb_amount > 0]
    effects = (offered.extra_days / offered.probability).to_numpy()
    assert effects == pytest.approx(days_per_redemption, abs=0.2)
    if days_per_redemption:
        assert sorted(offered.ggpass_id) == sorted(
            f"u-{user}" for user in range(0, 2000, 2)
        )
        assert set(offered.cb_amount) == {50}


def test_rare_bonus_amount_can_be_selected_and_holdout_confirms_uplift(spark):
    rng = random.Random(1)
    gameplay_rows = []
    offer_rows = []
    for user in range(2000):
        sent_at = datetime(2026, 1, 5 if user % 2 else 12)
        bonus = 80 if user < 7 else rng.choice([0, 5, 10, 20])
        redeemed = rng.random() < {0: 0, 5: 0.2, 10: 0.4, 20: 0.6, 80: 0.9}[bonus]
        redemption_fields = (sent_at, Decimal(bonus) / 2) if redeemed else (None, None)
        offer_rows.append(
            (user, f"u-{user}", sent_at, bonus == 0, bonus, *redemption_fields)
        )
        for offset in range(-2, rng.randint(1, 3) + 2 * redeemed):
            gameplay_rows.append(
                make_gameplay_row(
                    str(sent_at.date() + timedelta(days=offset)), user, 10_000
                )
            )
    tables = make_table_dfs(
        spark, {"gameplay": gameplay_rows, "bonus_offers": offer_rows, "game_rtp": []}
    )
    theo_df = with_theo(tables["gameplay"], tables["game_rtp"])
    as_of = date(2026, 1, 19)
    completed_offers_df = get_completed_offers(tables["bonus_offers"], theo_df, as_of)

    assert collect_sorted(
        select_best_offers(completed_offers_df, theo_df, as_of)
        .select("cb_amount")
        .distinct()
    ) == [(80,)]
    metrics = evaluate_holdout_uplift(completed_offers_df)
    assert metrics.send_date == "2026-01-12" and 0 < metrics.standard_error < 0.1
    assert metrics.predicted_extra_days == pytest.approx(
        metrics.measured_extra_days, abs=0.25
    )
    assert metrics.measured_extra_days == pytest.approx(0.8, abs=0.25)


def test_auc_distinguishes_nearly_equal_probabilities(spark):
    rows = [(0.5 + i * 1e-9, i >= 3) for i in range(6)]
    assert (
        evaluate_ranking(
            make_df(spark, rows, probability="double", won="boolean"), "won"
        ).auc
        == 1
    )


def test_activity_features_exclude_as_of_date(spark):
    days = (
        "2025-11-09",
        "2025-11-10",
        "2025-12-28",
        "2025-12-29",
        "2025-12-29",
        "2026-01-05",
    )
    gameplay_df = make_table_dfs(
        spark, {"gameplay": [make_gameplay_row(day, bet=33) for day in days]}
    )["gameplay"]
    (features,) = compute_activity_features(
        gameplay_df, [date(2026, 1, 5)], "bet"
    ).collect()
    assert (features.idle_days, features.active_days, features.daily_amount) == (
        7,
        3,
        44,
    )
    assert (features.log_days_7, features.log_days_14) == pytest.approx(
        (math.log(2), math.log(3))
    )
    assert features.log_amount_28 == pytest.approx(2)


@pytest.mark.parametrize(
    ("labels", "logistic", "expected"),
    [
        ([], True, 0.5),
        ([1, 1], True, 1),
        ([0, 0], True, 0),
        ([1, 0, 0, 0], True, 0.25),
        ([2, 4], False, 3),
    ],
)
def test_model_predicts_mean_on_degenerate_training_data(
    spark, labels, logistic, expected
):
    train_df = make_df(spark, [(1, label) for label in labels], x="double", y="int")
    model = Scorecard.fit(train_df, ["x"], F.col("y"), logistic)
    assert spark.range(1).select(model.score()).first()[0] == pytest.approx(
        expected, abs=0.001
    )


@pytest.mark.parametrize(
    ("query", "column", "greatest"),
    [
        (predictions.redemption_propensity, "probability", 1),
        (predictions.lapse_risk, "probability", 1),
        (predictions.theo_forecast, "predicted_theo", 1e6),
        (predictions.offer_uplift, "net_uplift", 1e6),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, query, column, greatest
):
    values = [value for (value,) in collect_sorted(query(spark, awkward_dir), column)]
    assert values and all(0 <= value <= greatest for value in values)
    assert query(spark, empty_dir).isEmpty()
