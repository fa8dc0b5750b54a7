"""Tests for the skew-safe alternatives to windows and joins, against brute-force results."""

import random
import statistics
from collections import defaultdict
from datetime import date
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from playworth.operators.changes import diff_rows
from playworth.operators.components import find_connected_components
from playworth.operators.joins import join_as_of_day, broadcast_if_small, join_dimension
from playworth.operators.ordered import RangePartitionedRows, compute_exact_medians
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_sorted,
    session_settings,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def series():
    """Return values by group key, including a hot key that holds most rows and a null key."""
    rng = random.Random(1)
    sizes = {"hot": 700, None: 150, **{f"g{i}": rng.randint(1, 6) for i in range(40)}}
    return {
        group: [rng.randint(-5, 40) for _ in range(size)]
        for group, size in sizes.items()
    }


@pytest.fixture
def numbered(spark, series):
    rows = [
        (group, *row) for group, values in series.items() for row in enumerate(values)
    ]
    return make_df(spark, rows, key="string", place="int", value="int").repartition(5)


def test_hot_key_is_split_across_range_partitions(numbered):
    partitioned_df = RangePartitionedRows.of(numbered, ["place"], ["key"]).sliced
    assert partitioned_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 250


def test_running_sums_carry_across_partitions(numbered, series):
    result = RangePartitionedRows.of(numbered, ["place"], ["key"]).with_running_sums(
        so_far=F.col("value")
    )
    expected = [
        (group, position, running_sum, sum(values))
        for group, values in series.items()
        for position, running_sum in enumerate(accumulate(values))
    ]
    assert_same_rows(
        collect_sorted(result.rows, "key", "place", "so_far", "so_far_total"), expected
    )


def test_global_rank_without_group_keys(numbered):
    hot_key_df = numbered.where(F.col("key") == "hot")
    ranked_df = (
        RangePartitionedRows.of(hot_key_df, ["place"])
        .with_running_sums(rank=F.lit(1))
        .rows
    )
    assert collect_sorted(ranked_df, "place", "rank") == [
        (position, position + 1) for position in range(700)
    ]


def test_lag_and_lead_skip_partitions_emptied_by_filter(numbered, series):
    filtered = RangePartitionedRows.of(numbered, ["place"], ["key"]).where(
        ~F.col("place").between(200, 600)
    )
    lag_lead_df = (
        filtered.with_previous("value", "before").with_next("value", "after").rows
    )
    expected = []
    for group, values in series.items():
        positions = [
            position for position in range(len(values)) if not 200 <= position <= 600
        ]
        padded = [None, *(values[position] for position in positions), None]
        expected += [
            (group, position, padded[i], padded[i + 2])
            for i, position in enumerate(positions)
        ]
    assert_same_rows(
        collect_sorted(lag_lead_df, "key", "place", "before", "after"), expected
    )


def test_medians_are_exact(numbered, series):
    expected = [
        (group, float(statistics.median(values))) for group, values in series.items()
    ]
    assert_same_rows(
        collect_sorted(compute_exact_medians(numbered, ["key"], "value")), expected
    )


def test_join_dimension_allows_aqe_skew_join(spark):
    key = F.when(F.col("id") < 20_000, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, 1, 12).select(
        key.alias("key"), F.sha2(F.hex("id"), 256).alias("pad")
    )
    counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" not in get_executed_plan(df.join(counts_df, "key", "left"))
        assert "skew=true" in get_executed_plan(join_dimension(df, counts_df, ["key"]))


def test_aggregate_is_broadcast_only_within_size_limit(spark):
    df = spark.range(1000).select(F.hex(F.col("id") % 10).alias("key"))
    counts_df = df.groupBy("key").count()
    assert "BroadcastHashJoin" in get_executed_plan(
        join_dimension(df, broadcast_if_small(counts_df), ["key"])
    )
    oversized_df = broadcast_if_small(counts_df, max_bytes=100)
    assert "Broadcast" not in get_executed_plan(
        join_dimension(df, oversized_df, ["key"])
    )


def test_join_dimension_matches_null_keys_only_when_null_safe(spark):
    df = make_df(spark, [(1,), (None,)], key="bigint")
    names_df = make_df(spark, [(1, "one"), (None, "none")], key="int", name="string")
    assert collect_sorted(join_dimension(df, names_df, ["key"])) == [
        (1, "one"),
        (None, None),
    ]
    assert collect_sorted(join_dimension(df, names_df, ["key"], null_safe=True)) == [
        (1, "one"),
        (None, "none"),
    ]


def test_as_of_join_returns_latest_value_even_if_null(spark):
    day1, day2, day3, day4 = (date(2026, 1, day) for day in range(1, 5))
    df = make_df(
        spark,
        [("g", day) for day in (day1, day2, day3, day4)],
        key="string",
        day="date",
    )
    changes_df = make_df(
        spark, [("g", day2, 7), ("g", day4, None)], key="string", day="date", rate="int"
    )
    joined_df = join_as_of_day(df, changes_df, ["key"], "day")
    assert collect_sorted(joined_df, "day", "rate") == [
        (day1, None),
        (day2, 7),
        (day3, 7),
        (day4, None),
    ]


def test_diff_rows_is_null_safe(spark):
    old_df = make_df(
        spark,
        [(None, None), ("a", 1), ("b", None), ("gone", 3)],
        key="string",
        value="int",
    )
    new_df = make_df(
        spark, [(None, None), ("a", 1), ("b", 2), ("new", 4)], key="string", value="int"
    )
    assert collect_sorted(diff_rows(old_df, new_df, ["key"])) == [
        ("a", 1, "unchanged"),
        ("b", 2, "updated"),
        ("gone", 3, "deleted"),
        ("new", 4, "inserted"),
        (None, None, "unchanged"),
    ]


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((2500, leaf) for leaf in range(2000, 2400)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)),
        (9000, 9000),
    ]
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        frontier = {start} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - roots.keys()
            )

    components_df = find_connected_components(
        make_df(spark, edges, one="bigint", other="bigint")
    )
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
