"""Retrain the segmentation model weekly to track drift in its centroids and bonuses."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.clustering.assignment import nearest_cluster
from playworth.clustering.fitting import fit_models
from playworth.clustering.model_store import ModelStore, Tier
from playworth.clustering.points import Centroids, held_points, manhattan_distance
from playworth.clustering.value_space import FEATURES, prepare_user_features
from playworth.config import Segmentation
from playworth.functions.money import offer_amount
from playworth.functions.numbers import stable_mean
from playworth.operators.offers import THEO_COL
from playworth.operators.play import aggregate_active_user_weeks
from playworth.operators.users import compute_user_averages
from playworth.sources.scratch import materialise

log = logging.getLogger(__name__)

TRAINING_PERIOD = timedelta(weeks=4)


def refit_weekly(
    gameplay_with_theo: DataFrame,
    store: ModelStore,
    start_date: date,
    end_date: date,
    initial_centroids: Centroids,
    settings: Segmentation = Segmentation(),
) -> DataFrame:
    """Fit and save a model for each Monday in an inclusive date range, and return the model rows.

    Each model is trained on the preceding four weeks. It is warm-started from the latest earlier
    model in the store, falling back to ``initial_centroids``, so cluster IDs stay stable. Mondays
    that already have a model are skipped, which lets an interrupted run resume. No model is saved
    for a Monday with fewer users than centroids.
    """
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    stored_dates = set(store.dates())
    if pending_dates := [
        day for day in days if day.weekday() == 0 and day not in stored_dates
    ]:
        played_at = F.col("aggregated_at")
        in_range = (played_at >= pending_dates[0] - TRAINING_PERIOD) & (
            played_at < pending_dates[-1]
        )
        weeks = materialise(
            aggregate_active_user_weeks(gameplay_with_theo.where(in_range)).drop(
                "bet", "ggr"
            )
        )
        for monday in pending_dates:
            week = F.col("game_week")
            centroids = store.centres(monday) or initial_centroids
            users = compute_user_averages(
                weeks.where((week >= monday - TRAINING_PERIOD) & (week < monday))
            )
            if tiers := _refit_tiers(
                prepare_user_features(users, settings.min_weekly_theo),
                centroids,
                settings,
            ):
                store.save(monday, tiers)
                log.info("model %s of %s: %s", store.name, monday, tiers)
    return store.read([day for day in store.dates() if start_date <= day <= end_date])


def _refit_tiers(
    users: DataFrame, initial_centroids: Centroids, settings: Segmentation
) -> list[Tier]:
    users = materialise(users.select(THEO_COL, *FEATURES))
    with held_points(users, FEATURES) as points:
        if points.count < len(initial_centroids):
            return []
        model = fit_models(
            points, {0: initial_centroids}, max_iterations=settings.max_iterations
        )[0]
    bonus = offer_amount(stable_mean(F.col(THEO_COL)), settings.offer)
    summary = users.groupBy(nearest_cluster(FEATURES, model.assigned_by)).agg(
        F.count("*"), bonus
    )
    stats_by_cluster = {cluster: stats for cluster, *stats in summary.collect()}
    tiers = []
    for cluster, (old, new) in enumerate(
        zip(initial_centroids, model.centres, strict=True)
    ):
        size, amount = stats_by_cluster.get(cluster, (0, None))
        tiers.append(Tier(cluster, *new, size, manhattan_distance(old, new), amount))
    return tiers
