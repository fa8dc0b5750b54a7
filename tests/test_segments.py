"""Tests for the invariants of the segmentation job and the other user clusterings."""

import logging
import math

import numpy as np
import pytest

from playworth.clustering.segments import segment_by_category_mix
from playworth.config import Segmentation
from playworth.plans.publish import publish_user_list
from playworth.plans.segment import (
    MalformedExportError,
    load_weekly_csv,
    run_segmentation,
)
from playworth.queries import segmentation
from playworth.sources.schemas import WEEKLY_COLUMNS, SchemaError
from tests.helpers import (
    connect_duckdb,
    read_csv_folder,
    collect_sorted,
    write_csv_file,
)
from tests.warehouses import EDGE_CASE_TEXTS, make_table_dfs, make_gameplay_row

HEADER = [name.upper() for name in WEEKLY_COLUMNS]


def make_weekly_line(user_id, theo, days, nickname="nick"):
    return [
        "2025-12-01",
        user_id,
        user_id,
        nickname,
        "A",
        "SITE01",
        "SLOT",
        "1",
        "-1",
        theo,
        days,
    ]


def distances_to_medians(points, labels):
    """Return the L1 distance from every point to each cluster's median, keyed by cluster label."""
    return {
        label: np.abs(points - np.median(points[labels == label], axis=0)).sum(axis=1)
        for label in set(labels)
    }


def distances_to_assigned_median(points, labels):
    distances = distances_to_medians(points, labels)
    return np.array([distances[label][index] for index, label in enumerate(labels)])


def assert_assigned_to_nearest_median(points, labels):
    min_distances = np.min(list(distances_to_medians(points, labels).values()), axis=0)
    assert (distances_to_assigned_median(points, labels) <= min_distances + 0.001).all()


@pytest.fixture
def weekly_csv(tmp_path):
    """Write a CSV with three well-separated user groups, a low-theo user and a malformed row."""
    rng = np.random.default_rng(1)
    lines = [
        make_weekly_line(
            f"0{days}{index:02d}",
            f"{theo * rng.uniform(0.9, 1.1):,.2f}",
            days,
            nickname,
        )
        for theo, days in ((30, 1), (250, 4), (2050, 7))
        for index, nickname in enumerate(EDGE_CASE_TEXTS)
    ]
    lines += [
        make_weekly_line("small", "9.99", 1),
        make_weekly_line("0100", "#VALUE!", 1, " a,\n"),
    ]
    return write_csv_file(tmp_path / "weekly.csv", HEADER, lines)


def test_segmentation_job(spark, weekly_csv, tmp_path, caplog):
    users_dir = str(tmp_path / "users")
    summary_dir = str(tmp_path / "summary")
    run_segmentation(
        spark, weekly_csv, users_dir, summary_dir, Segmentation(max_clusters=1)
    )
    with caplog.at_level(logging.INFO, "playworth"):
        result = run_segmentation(spark, weekly_csv, users_dir, summary_dir)

    assert result.audience_size == 33
    assert (
        f"33 users, elbow at k={result.chosen_k}, bonuses {result.bonuses}"
        in caplog.text
    )
    users_df = result.users.toPandas()
    points = np.c_[
        np.log10(users_df.avg_weekly_theo_win + 1), users_df.avg_weekly_days_played
    ]
    assert_assigned_to_nearest_median(points, users_df.cluster.to_numpy())
    assert users_df.groupby("cluster").avg_weekly_days_played.nunique().max() == 1
    means = users_df.groupby("cluster").avg_weekly_theo_win.mean()
    assert means.is_monotonic_increasing
    assert result.bonuses == {
        rank: 10 * math.ceil(mean / 100) for rank, mean in enumerate(means, 1)
    }

    exported = read_csv_folder(users_dir)
    assert [record["ggpass_id"] for record in exported] == sorted(users_df.ggpass_id)
    assert {record["nickname"] for record in exported} == set(EDGE_CASE_TEXTS)
    summary = read_csv_folder(summary_dir)
    bonuses = [(int(row["cluster"]), int(row["cb_amount"])) for row in summary]
    assert bonuses == list(result.bonuses.items())
    assert len(list((tmp_path / "summary").glob("*.csv"))) == 1

    published_df = publish_user_list(
        spark, users_dir, f"{tmp_path}/cohort", f"{tmp_path}/set_aside"
    )
    pricing_cols = ("ggpass_id", "cluster", "cb_amount", "avg_weekly_theo_win")
    assert collect_sorted(published_df, *pricing_cols) == collect_sorted(
        result.users, *pricing_cols
    )


def test_malformed_rows_are_quarantined_unchanged(spark, weekly_csv, tmp_path):
    assert load_weekly_csv(spark, weekly_csv, str(tmp_path / "rejected")).count() == 34
    (record,) = read_csv_folder(tmp_path / "rejected")
    assert list(record.values()) == [
        "36",
        *make_weekly_line("0100", "#VALUE!", "1", " a,\n"),
    ]


def test_quarantine_file_used_as_input_is_not_overwritten(spark, weekly_csv, tmp_path):
    load_weekly_csv(spark, weekly_csv, f"{tmp_path}/users_rejected")
    (quarantine_file,) = (tmp_path / "users_rejected").glob("*.csv")
    with pytest.raises(FileExistsError, match="overlap"):
        run_segmentation(
            spark, quarantine_file.as_uri(), f"{tmp_path}/users", f"{tmp_path}/summary"
        )
    assert quarantine_file.exists()


def test_strict_load_raises_on_malformed_row(spark, weekly_csv, tmp_path):
    with pytest.raises(MalformedExportError, match="line 36 .* '#VALUE!'"):
        load_weekly_csv(spark, weekly_csv, str(tmp_path / "rejected"), strict=True)


def test_load_raises_on_missing_column_before_writing(spark, tmp_path):
    path = write_csv_file(tmp_path / "weekly.csv", HEADER[:-1], [])
    with pytest.raises(SchemaError, match="days_played"):
        load_weekly_csv(spark, path, str(tmp_path / "rejected"))
    assert not (tmp_path / "rejected").exists()


def test_segment_summary_reconciles_with_user_features(spark, awkward_dir):
    summary = (
        segmentation.segment_summary(spark, awkward_dir)
        .toPandas()
        .sort_values("cluster")
    )
    theo = (
        connect_duckdb(awkward_dir)
        .sql(segmentation.USER_FEATURES_SQL)
        .df()
        .avg_weekly_theo_win
    )

    assert list(summary.cluster) == list(range(1, len(summary) + 1))
    assert summary.avg_weekly_theo_win_mean.is_monotonic_increasing
    assert list(summary.cb_amount) == list(
        10 * np.ceil(summary.avg_weekly_theo_win_mean / 100)
    )
    assert summary.user_count.sum() == len(theo)
    assert summary.user_count @ summary.avg_weekly_theo_win_mean == pytest.approx(
        theo.sum()
    )
    assert summary.avg_weekly_theo_win_max.max() == pytest.approx(theo.max())


def test_empty_input_yields_no_segments(spark, empty_dir):
    assert segmentation.segment_summary(spark, empty_dir).isEmpty()
    assert segmentation.category_mix_segments(spark, empty_dir).isEmpty()


def test_category_mix_clustering_costs_less_than_single_cluster(spark, sample_dir):
    users = sorted(segmentation.category_mix_segments(spark, sample_dir).collect())
    stakes = connect_duckdb(sample_dir).sql(
        "SELECT ggpass_id, category_id, bet::DOUBLE AS bet FROM gameplay WHERE bet > 0"
    )
    totals = stakes.df().pivot_table(
        "bet", "ggpass_id", "category_id", "sum", fill_value=0
    )
    shares = np.array([u.shares for u in users])
    labels = np.array([u.cluster for u in users])

    assert [user.ggpass_id for user in users] == list(totals.index)
    assert shares == pytest.approx(totals.div(totals.sum(axis=1), axis=0).to_numpy())
    assert_assigned_to_nearest_median(shares, labels)
    single_cluster_cost = np.abs(shares - np.median(shares, axis=0)).sum()
    assert (
        distances_to_assigned_median(shares, labels).sum() < 0.8 * single_cluster_cost
    )


def test_proportional_bets_yield_identical_category_shares(spark):
    bets_by_player = {
        1: ("0.1", "0.2"),
        2: ("1", "2"),
        3: ("0.7", "1.4"),
        4: ("5", "-5"),
    }
    gameplay_rows = [
        make_gameplay_row(player=player, bet=bet, category_id=category)
        for player, bets in bets_by_player.items()
        for bet, category in zip(bets, ("a.b", "`"), strict=True)
    ]
    segments_df = segment_by_category_mix(
        make_table_dfs(spark, {"gameplay": gameplay_rows})["gameplay"],
        clusters=3,
        seed=1,
    )
    assert collect_sorted(segments_df, "shares", "cluster") == [
        ([0, 1], 0),
        *[([2 / 3, 1 / 3], 0)] * 3,
    ]


def test_category_mix_handles_high_cardinality_categories(spark):
    # The 1,000 rare category codes are synthetic.
    gameplay_rows = [
        make_gameplay_row(player=player, bet=bet, category_id=category)
        for player in range(1, 101)
        for bet, category in [
            (str(100 + player), "AB"[player % 2]),
            *[("1", f"stray {player:03d} {code}") for code in range(10)],
        ]
    ]
    segments_df = segment_by_category_mix(
        make_table_dfs(spark, {"gameplay": gameplay_rows})["gameplay"],
        clusters=2,
        seed=1,
    )
    shares, labels = map(
        np.array, zip(*collect_sorted(segments_df, "shares", "cluster"), strict=True)
    )

    assert shares.shape == (100, 1_002) and shares.sum(axis=1) == pytest.approx(1)
    assert len(set(zip(labels, shares[:, 0] > 0, strict=True))) == len(set(labels)) == 2
    assert_assigned_to_nearest_median(shares, labels)
