"""Tests for tier pricing with a fixed cluster count and for weekly model refits."""

import math
from datetime import date, timedelta

import numpy as np

from playworth.clustering.model_store import ModelStore
from playworth.config import Segmentation
from playworth.plans import refit
from playworth.plans.segment import run_tier_pricing, run_segmentation
from playworth.queries.extraction import WEEKLY_USER_THEO_SQL
from playworth.queries.segmentation import weekly_model_refit
from playworth.queries.standard import SAVED_CENTROIDS, load_gameplay_with_theo
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    read_csv_folder,
    collect_sorted,
    write_csv_file,
)

HEADER = "game_week ggpass_id cid nickname brand_id site_id top_category theo_win days_played"
DAY = date(2026, 2, 2)


def write_weekly_csv(folder, users):
    """Write a weekly CSV of synthetic users, without the stake and revenue columns."""
    lines = [
        ["", f"u{index:02d}", *[""] * 5, *metrics]
        for index, metrics in enumerate(users)
    ]
    return write_csv_file(folder / "weekly.csv", HEADER.split(), lines)


def reference_refits(data_dir, mondays):
    weekly_df = connect_duckdb(data_dir).sql(WEEKLY_USER_THEO_SQL).df()
    centroids = np.array(SAVED_CENTROIDS)
    for monday in mondays:
        age_days = (np.datetime64(monday) - weekly_df.game_week).dt.days
        users_df = (
            weekly_df[age_days.between(1, 28)]
            .groupby("ggpass_id")[["theo_win", "days_played"]]
            .mean()
        )
        theo, days = users_df[users_df.theo_win >= 10].to_numpy().T
        points = np.c_[np.log10(theo + 1), days]
        initial_centroids = centroids
        while len(points) >= 4:
            labels = np.abs(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            new_centroids = centroids.copy()
            for cluster in set(labels):
                new_centroids[cluster] = np.median(points[labels == cluster], axis=0)
            if np.allclose(new_centroids, centroids):
                for cluster, drift in enumerate(
                    np.abs(centroids - initial_centroids).sum(axis=1).tolist()
                ):
                    cluster_theo = theo[labels == cluster]
                    bonus = (
                        10 * math.ceil(cluster_theo.mean() / 100)
                        if len(cluster_theo)
                        else None
                    )
                    yield monday, cluster, *centroids[cluster].tolist(), len(
                        cluster_theo
                    ), drift, bonus
                break
            centroids = new_centroids


def test_fixed_k_tiers_are_ranked_priced_and_saved(spark, tmp_path):
    path = write_weekly_csv(
        tmp_path, [(999, 4), (99, 1), (9999, 7)] * 5 + [("#VALUE!", 1)]
    )
    tiers_df = run_tier_pricing(
        spark, path, f"{tmp_path}/out", Segmentation(clusters=3), "spring", DAY
    )
    assert collect_sorted(tiers_df.drop("ggpass_id").distinct()) == [
        (1, 10, 99, 1, 2, 1, True),
        (2, 100, 999, 4, 3, 4, True),
        (3, 1000, 9999, 7, 4, 7, True),
    ]
    assert len(read_csv_folder(tmp_path / "out" / "users_rejected")) == 1
    store = ModelStore(spark, f"{tmp_path}/out/models", "spring")
    assert store.centres(DAY) == ((2, 1), (3, 4), (4, 7))
    assert store.centres(DAY - timedelta(days=1)) == ()


def test_fixed_k_matches_elbow_result_for_same_k(spark, tmp_path):
    rng = np.random.default_rng(1)
    users = zip(10 + rng.lognormal(4, 1.5, 60), rng.integers(1, 8, 60), strict=True)
    path = write_weekly_csv(tmp_path, users)
    output_dirs = (f"{tmp_path}/users", f"{tmp_path}/summary")
    elbow_result = run_segmentation(
        spark, path, *output_dirs, Segmentation(max_clusters=7)
    )
    fixed_k_result = run_segmentation(
        spark, path, *output_dirs, Segmentation(clusters=elbow_result.chosen_k)
    )
    assert collect_sorted(fixed_k_result.users) == collect_sorted(elbow_result.users)


def test_fewer_users_than_tiers_yields_single_tier_without_centroid(spark, tmp_path):
    path = write_weekly_csv(tmp_path, [(50, 1), (350, 2)])
    tiers_df = run_tier_pricing(
        spark, path, f"{tmp_path}/out", Segmentation(clusters=4), "spring", DAY
    )
    assert collect_sorted(tiers_df) == [
        ("u00", 1, 20, 50, 1, None, None, False),
        ("u01", 1, 20, 350, 2, None, None, False),
    ]


def test_weekly_refit_matches_reference_implementation(spark, tiny_dir, empty_dir):
    mondays = [date(2025, 12, 1) + timedelta(weeks=offset) for offset in range(10)]
    expected = list(reference_refits(tiny_dir, mondays))
    assert len(expected) == 40
    assert_same_rows(weekly_model_refit(spark, tiny_dir).collect(), expected)
    assert weekly_model_refit(spark, empty_dir).isEmpty()


def test_interrupted_refit_resumes_from_incomplete_week(spark, awkward_dir, tmp_path):
    mondays = [date(2025, 11, 24) + timedelta(weeks=offset) for offset in range(4)]
    gameplay_df = load_gameplay_with_theo(spark, awkward_dir)
    store = ModelStore(spark, str(tmp_path), "weekly")
    refit.refit_weekly(gameplay_df, store, mondays[0], mondays[2], SAVED_CENTROIDS)
    first_marker, second_marker = sorted(tmp_path.glob("*/*/_SUCCESS"))
    # Remove the second model's _SUCCESS marker to simulate an interrupted write.
    second_marker.unlink()
    written_at = first_marker.stat().st_mtime_ns

    models_df = refit.refit_weekly(
        gameplay_df, store, mondays[0], mondays[3], SAVED_CENTROIDS
    )
    assert_same_rows(models_df.collect(), list(reference_refits(awkward_dir, mondays)))
    assert first_marker.stat().st_mtime_ns == written_at
