"""Tests for k-medians fitting and evaluation against hand-computed and brute-force results."""

from dataclasses import replace
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from playworth.clustering import model_tables, selection
from playworth.clustering.assignment import assign_clusters
from playworth.clustering.fitting import fit_models, compute_total_costs
from playworth.clustering.medians import KMediansStep
from playworth.clustering.points import held_points
from playworth.clustering.runs import pack_runs
from playworth.clustering.seeding import sample_initial_centroids
from playworth.clustering.silhouette import compute_mean_silhouettes
from playworth.queries import clusters
from playworth.sources.scratch import materialise
from tests.helpers import make_df, collect_sorted

XY_FEATURES = ("x", "y")
TWO_BLOBS = [(0, 0), (1, 0), (0, 1), (10, 10), (11, 10), (10, 12)]


def make_points_df(spark, points, features=XY_FEATURES):
    return make_df(spark, list(map(tuple, points)), **dict.fromkeys(features, "double"))


def generate_skewed_points(size, seed=1):
    """Generate points with a long-tailed x and a low-cardinality y; a third are identical."""
    rng = np.random.default_rng(seed)
    points = np.c_[rng.lognormal(0, 0.7, size), rng.integers(2, 14, size) / 2]
    points[: size // 3] = points[0]
    return points


def manhattan_distances(points, centroids):
    return np.array(
        [[np.abs(point - centroid).sum() for centroid in centroids] for point in points]
    )


def assert_centroids_are_medians(points, centroids):
    labels = manhattan_distances(points, centroids).argmin(axis=1)
    for cluster in set(labels):
        assert centroids[cluster] == pytest.approx(
            np.median(points[labels == cluster], 0), rel=1.1e-5
        )


def fit(spark, points, initial_centroids, features=XY_FEATURES, **kwargs):
    df = make_points_df(spark, points, features)
    return collect_sorted(
        model_tables.fit_kmedians(df, features, initial_centroids, **kwargs)
    )


def test_fit_converges_on_two_blobs(spark):
    assert fit(spark, TWO_BLOBS, ((0, 0), (1, 0))) == [
        (0, 0, 0, 3, 2, 3, True),
        (1, 10, 10, 3, 3, 3, True),
    ]


def test_unconverged_fit_returns_updated_centroids_with_last_assignment(spark):
    assert fit(spark, TWO_BLOBS, ((0, 0), (1, 0)), max_iterations=1) == [
        (0, 0, 0.5, 2, 1, 1, False),
        (1, 10, 10, 4, 60, 1, False),
    ]


def test_empty_cluster_keeps_its_centroid(spark):
    assert fit(spark, [(1, 1)] * 3, ((1, 1), (1, 1))) == [
        (0, 1, 1, 3, 0, 1, True),
        (1, 1, 1, 0, 0, 1, True),
    ]


def test_median_of_even_count_averages_middle_values(spark):
    assert fit(spark, [(1,), (2,), (3,), (10,)], ((1,),), ["x"]) == [
        (0, 2.5, 4, 10, 2, True)
    ]


def test_fit_is_empty_with_fewer_points_than_centroids(spark):
    assert fit(spark, [(0, 0), (1, 1)], ((0, 0), (1, 1), (2, 2))) == []


def test_assignment_uses_manhattan_distance_and_breaks_ties_by_lowest_index(spark):
    labelled_df = assign_clusters(
        make_points_df(spark, [(0, 0), (2.5, 1)]), XY_FEATURES, ((2, 2), (3, 0))
    )
    assert collect_sorted(labelled_df, "cluster", "x", "distance") == [
        (0, 2.5, 1.5),
        (1, 0, 3),
    ]


@pytest.mark.parametrize(("size", "bins"), [(301, 2), (300, 3), (24_000, 64)])
def test_medians_are_exact_for_any_number_of_refinement_passes(spark, size, bins):
    points = generate_skewed_points(size) * [1e6, 1]
    models = {0: ((0.0, 0.0),), 1: ((5e5, 2.0), (1e6, 2.0), (2e6, 6.0), (-9e9, 0.0))}
    medians = {}
    with held_points(make_points_df(spark, points), XY_FEATURES) as cached_points:
        step = KMediansStep(cached_points, clusters=4, bins=bins)
        while pending_models := {
            model: models[model] for model in models.keys() - medians.keys()
        }:
            medians |= step(pending_models)

    for model, centroids in models.items():
        labels = manhattan_distances(points, centroids).argmin(axis=1)
        assert medians[model] == tuple(
            (
                tuple(np.median(points[labels == cluster], 0))
                if cluster in labels
                else centroid
            )
            for cluster, centroid in enumerate(centroids)
        )


def test_bin_count_does_not_change_fit(spark):
    with held_points(
        make_points_df(spark, generate_skewed_points(120)), XY_FEATURES
    ) as cached_points:
        initial_centroids = sample_initial_centroids(cached_points, 3, seeds=[1, 2])
        assert fit_models(
            cached_points, initial_centroids, partial(KMediansStep, bins=8)
        ) == fit_models(cached_points, initial_centroids)


@pytest.mark.parametrize(("length", "bins"), [(4, 16), (50, 8192)])
def test_packing_points_into_runs_does_not_change_fit(spark, length, bins):
    with held_points(
        make_points_df(spark, generate_skewed_points(3000)), XY_FEATURES
    ) as cached_points:
        initial_centroids = {
            0: ((1.0, 2.0), (1.0, 2.0), (2.0, 3.0)),
            **sample_initial_centroids(cached_points, 5, seeds=[1]),
        }
        packed_points = replace(
            cached_points, runs=materialise(pack_runs(cached_points.rows, "x", length))
        )
        assert packed_points.runs.count() < 2200 / length + 12
        step_factory = partial(KMediansStep, bins=bins)
        assert fit_models(packed_points, initial_centroids, step_factory) == fit_models(
            cached_points, initial_centroids
        )


def test_large_input_is_packed_and_survives_cache_eviction(spark):
    points = np.c_[
        np.random.default_rng(1).lognormal(0, 0.7, 12_000), np.tile([1, 1.5], 6000)
    ]
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs

    def make_evicting_step(cached_points, clusters):
        step = KMediansStep(cached_points, clusters)

        def drop_cache_and_step(models):
            for rdd in get_persistent_rdds().values():
                rdd.unpersist(True)
            return step(models)

        return drop_cache_and_step

    with held_points(make_points_df(spark, points), XY_FEATURES) as cached_points:
        assert cached_points.runs is not None
        fits = fit_models(
            cached_points, {0: ((0.5, 1.0), (1.0, 1.5), (3.0, 1.0))}, make_evicting_step
        )
    assert_centroids_are_medians(points, fits[0].centres)
    assert not get_persistent_rdds()


def test_array_and_scalar_feature_columns_give_same_seeding_and_fit(spark):
    scalar_df = make_points_df(spark, generate_skewed_points(300))
    fits = []
    array_df = scalar_df.selectExpr("array(x, y) AS xy")
    for points_context in (
        held_points(scalar_df, XY_FEATURES),
        held_points(array_df, ["xy"], vector_length=2),
    ):
        with points_context as points:
            fits.append(
                fit_models(
                    points, sample_initial_centroids(points, 3, [7]), max_iterations=2
                )
            )
    assert fits[0] == fits[1]


def test_cost_never_increases_across_iterations(spark):
    with held_points(
        make_points_df(spark, generate_skewed_points(200)), XY_FEATURES
    ) as cached_points:
        centroid_history = [((0.1, 1.0), (0.2, 1.0), (0.3, 1.5))]
        for _ in range(5):
            centroid_history.append(
                fit_models(cached_points, {0: centroid_history[-1]}, max_iterations=1)[
                    0
                ].centres
            )
        costs = list(
            compute_total_costs(
                cached_points, dict(enumerate(centroid_history))
            ).values()
        )
    assert costs == sorted(costs, reverse=True)
    assert costs[-1] < costs[0] / 2


def test_initial_centroids_repeat_only_when_distinct_points_are_exhausted(spark):
    with held_points(
        make_points_df(spark, [(1, 1)] * 3 + [(2, 2)]), XY_FEATURES
    ) as cached_points:
        assert sorted(sample_initial_centroids(cached_points, 2, [1])[1]) == [
            (1, 1),
            (2, 2),
        ]
        assert sorted(sample_initial_centroids(cached_points, 9, [1])[1]) == [
            (1, 1),
            (1, 1),
            (1, 1),
            (2, 2),
        ]


def test_first_k_initial_centroids_are_independent_of_sample_size(spark):
    with held_points(
        make_points_df(spark, generate_skewed_points(3000)), XY_FEATURES
    ) as cached_points:
        assert (
            len(
                {
                    sample_initial_centroids(cached_points, count, [1])[1][:4]
                    for count in (4, 15, 80)
                }
            )
            == 1
        )


@pytest.mark.parametrize(
    ("costs", "k"),
    [
        ([100, 40, 20, 15, 12], 2),
        ([10, 6, 3, 1, 0], 3),
        ([9, 4, 1, 0], 2),
        ([30, 20, 10], 1),
        ([5], 1),
    ],
)
def test_find_elbow(costs, k):
    assert selection.find_elbow(costs) == k


def test_distances_to_chord_are_perpendicular():
    assert selection.distances_to_chord([4, 0, 0, 0]) == pytest.approx([0, 1.6, 0.8, 0])


def test_cost_curve_matches_brute_force_under_any_partitioning(spark):
    points = generate_skewed_points(200)
    df = make_points_df(spark, points)
    curve = model_tables.compute_cost_curve(
        df, XY_FEATURES, max_clusters=6, seed=1
    ).collect()

    assert [len(row.centre_x) for row in curve] == [1, 2, 3, 4, 5, 6]
    for row in curve:
        centroids = np.c_[row.centre_x, row.centre_y]
        assert row.converged
        assert row.cost == pytest.approx(
            manhattan_distances(points, centroids).min(axis=1).sum()
        )
        assert_centroids_are_medians(points, centroids)
    assert [row.k for row in curve if row.is_chosen] == [
        selection.find_elbow([r.cost for r in curve])
    ]
    assert (
        model_tables.compute_cost_curve(
            df.repartition(7), XY_FEATURES, 6, seed=1
        ).collect()
        == curve
    )


def test_cost_curve_when_k_exceeds_point_count(spark):
    curve_df = model_tables.compute_cost_curve(
        make_points_df(spark, [(0, 0), (4, 2)]), XY_FEATURES, 3, seed=1
    )
    assert collect_sorted(curve_df, "k", "cost", "converged", "is_chosen") == [
        (1, 6, True, False),
        (2, 0, True, True),
        (3, 0, False, False),
    ]


def test_restart_costs_and_rand_index_match_brute_force(spark):
    points = generate_skewed_points(90)
    fits = model_tables.evaluate_restarts(
        make_points_df(spark, points), XY_FEATURES, 4, seeds=range(5)
    ).collect()
    distances_by_seed = {
        row.seed: manhattan_distances(points, np.c_[row.centre_x, row.centre_y])
        for row in fits
    }
    same_cluster = {
        seed: np.array(
            [left == right for left, right in combinations(distances.argmin(axis=1), 2)]
        )
        for seed, distances in distances_by_seed.items()
    }
    (best,) = [row for row in fits if row.is_best]

    assert best == min(fits, key=lambda row: (row.cost, row.seed))
    assert len({row.cost for row in fits}) > 1
    for row in fits:
        assert row.cost == pytest.approx(distances_by_seed[row.seed].min(axis=1).sum())
        assert row.agreement == pytest.approx(
            (same_cluster[row.seed] == same_cluster[best.seed]).mean()
        )


def test_grouped_fits_across_batches_match_individual_fits(spark):
    groups = {"a": TWO_BLOBS, "b": [(5, 5)], "c": TWO_BLOBS[1:], None: TWO_BLOBS}
    rows = [(name, *point) for name, points in groups.items() for point in points]
    initial_centroids = ((0, 0), (1, 0))
    df = make_df(spark, rows, name="string", x="double", y="double")
    fits_df = model_tables.fit_kmedians_by_group(
        df, XY_FEATURES, "name", initial_centroids, groups_per_batch=2
    )
    assert collect_sorted(fits_df) == [
        (name, *row)
        for name in "ac"
        for row in fit(spark, groups[name], initial_centroids)
    ]


def test_approx_fit_cost_is_close_to_exact_fit_cost(spark, sample_dir):
    points = np.array(
        collect_sorted(
            clusters.load_cohort_features(spark, sample_dir), "log_theo", "days"
        )
    )
    approx_fit = sorted(clusters.approx_kmedians(spark, sample_dir).collect())
    distances = manhattan_distances(
        points, [(row.centre_log_theo, row.centre_days) for row in approx_fit]
    )

    assert [row.point_count for row in approx_fit] == list(
        np.bincount(distances.argmin(axis=1))
    )
    cost = sum(row.cost for row in approx_fit)
    assert cost == pytest.approx(distances.min(axis=1).sum())
    assert cost <= 1.02 * sum(
        row.cost for row in clusters.fit_kmedians(spark, sample_dir).collect()
    )


def test_approx_fit_applies_small_centroid_updates_that_reduce_cost(spark):
    initial_centroids = ((1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 5.0))
    df = make_points_df(spark, [(x + 0.0004, y) for x, y in initial_centroids] * 250)
    assert (
        collect_sorted(
            model_tables.fit_kmedians_approx(df, XY_FEATURES, initial_centroids), "cost"
        )
        == [(0,)] * 4
    )


def make_labelled_df(spark, points, labels):
    rows = [(*point, int(label)) for point, label in zip(points, labels, strict=True)]
    return make_df(spark, rows, x="double", y="double", cluster="int")


@pytest.mark.usefixtures("spread_out")
def test_silhouettes_match_brute_force(spark):
    points = generate_skewed_points(150)
    labels = np.r_[
        manhattan_distances(points[:-1], [(1, 1), (1, 3), (2, 6)]).argmin(axis=1), 4
    ]
    pairwise_distances = manhattan_distances(points, points)

    def compute_silhouette(index):
        same_cluster = labels == labels[index]
        if same_cluster.sum() == 1:
            return 0
        a = pairwise_distances[index, same_cluster].sum() / (same_cluster.sum() - 1)
        b = min(
            pairwise_distances[index, labels == other].mean()
            for other in set(labels) - {labels[index]}
        )
        return (b - a) / max(a, b)

    scores = np.array([compute_silhouette(index) for index in range(len(points))])
    assert collect_sorted(
        compute_mean_silhouettes(
            make_labelled_df(spark, points, labels), XY_FEATURES, clusters=5
        )
    ) == [
        (
            cluster,
            (labels == cluster).sum(),
            pytest.approx(scores[labels == cluster].mean()),
        )
        for cluster in (0, 1, 2, 4)
    ]


def test_silhouette_is_null_for_single_cluster(spark):
    labelled_df = make_labelled_df(spark, TWO_BLOBS, [1] * 6)
    assert collect_sorted(
        compute_mean_silhouettes(labelled_df, XY_FEATURES, clusters=2)
    ) == [(1, 6, None)]
