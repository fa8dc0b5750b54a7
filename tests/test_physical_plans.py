"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date, timedelta

import pytest

from playworth.models.habits import compute_activity_features
from playworth.operators.play import get_daily_play_around_user_dates
from playworth.operators.weekly_kpi import EXTRACT_TABLES, weekly_kpi
from playworth.queries import audience, extraction, reports
from playworth.queries.standard import SCOPE
from playworth.sources.warehouse import Warehouse
from tests.helpers import make_df, session_settings
from tests.warehouses import make_table_dfs, make_gameplay_row


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns the physical plan with automatic broadcast joins disabled."""

    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, settings):
        yield get_plan


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def test_weekly_kpi_prunes_every_gameplay_scan_and_has_no_window(
    spark, tiny_dir, explain
):
    plan = explain(weekly_kpi(Warehouse(spark, tiny_dir).tables(EXTRACT_TABLES), SCOPE))
    gameplay_scans = find_file_scans(plan, "gameplay")

    assert sorted(
        scan.split("ReadSchema: ")[1].count(":") for scan in gameplay_scans
    ) == [3, 5, 6, 9]
    assert all(
        "GreaterThanOrEqual(aggregated_at,2025-" in scan for scan in gameplay_scans
    )
    assert (
        sum("EqualTo(general_game_type,STUDIO_A)" in scan for scan in gameplay_scans)
        == 1
    )
    assert not re.search("Window|Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_weekly_user_theo_shuffles_aggregated_gameplay_once(spark, tiny_dir, explain):
    plan = explain(extraction.weekly_user_theo(spark, tiny_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "game_week",
        "game_code",
    ]


def test_eligibility_scans_each_table_once_and_forces_no_broadcast(
    spark, tiny_dir, explain
):
    plan = explain(audience.eligible_players(spark, tiny_dir))
    assert plan.count("FileScan") == 6
    assert "EqualTo(channel_type,Email)" in find_file_scans(plan, "consent")[0]
    assert "Broadcast" not in plan


def test_top_users_applies_window_group_limit_before_shuffle(spark, tiny_dir, explain):
    plan = explain(reports.top_users_per_site(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_activity_features_prune_date_partitions(spark, awkward_dir, tmp_path, explain):
    partitioned_warehouse = Warehouse(spark, str(tmp_path))
    gameplay_df = Warehouse(spark, awkward_dir).table("gameplay")
    gameplay_df.write.partitionBy("aggregated_at").parquet(
        partitioned_warehouse.location("gameplay")
    )
    plan = explain(
        compute_activity_features(
            partitioned_warehouse.table("gameplay"), [date(2026, 1, 5)], "bet"
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-11-10[^]]*<= 2026-01-04", plan)


def test_daily_mailings_do_not_fan_out_gameplay_join(spark, explain):
    days = [date(2025, 10, 1) + timedelta(days=offset) for offset in range(120)]
    rows = [
        make_gameplay_row(str(day), player) for day in days for player in range(60)
    ] * 3
    offers = [(f"u-{player}", days[60 + player]) for player in range(60)]
    user_dates_df = make_df(spark, offers * 2, ggpass_id="string", as_of="date")
    gameplay_df = make_table_dfs(spark, {"gameplay": rows})["gameplay"]
    daily_play_df = get_daily_play_around_user_dates(
        gameplay_df, "bet", user_dates_df, range(-56, 0)
    )

    assert daily_play_df.count() == len(offers) * 56
    (join_line,) = [
        line for line in explain(daily_play_df).splitlines() if "Join" in line
    ]
    assert re.search(r"Join \[ggpass_id#\d+, period#", join_line)
