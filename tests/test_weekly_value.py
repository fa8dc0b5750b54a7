"""Test weekly KPI aggregation and user features against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from playworth.operators.users import build_user_features
from playworth.operators.weekly_export import clean_lines
from playworth.operators.weekly_kpi import weekly_kpi
from playworth.queries.segmentation import CLEAN_LINES_SQL
from playworth.queries.standard import SCOPE
from playworth.sources.schemas import WEEKLY_EXPORT
from playworth.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql, make_df
from tests.warehouses import (
    make_eligible_player_tables,
    make_table_dfs,
    make_gameplay_row,
)

RTP_ROWS = [
    ("rated", Decimal("0.97"), datetime(2025, 1, 1)),
    ("withdrawn", Decimal("0.90"), datetime(2025, 1, 1)),
    ("withdrawn", None, datetime(2025, 2, 1)),
]
GAMEPLAY_ROWS = [
    make_gameplay_row(player=1, game_type="rated"),
    make_gameplay_row(player=1, bet=50, game_type="unknown"),
    make_gameplay_row(player=2, game_type="withdrawn"),
    *(
        make_gameplay_row(day, player=3)
        for day in ("2025-11-30", "2025-12-07", "2025-12-08", "2026-01-01")
    ),
    make_gameplay_row(player=4, bet=10),
    make_gameplay_row("2025-12-03", player=4, bet=-10),
    make_gameplay_row(player=5, nickname="shared"),
    make_gameplay_row("2025-12-02", player=5, bet=7),
    make_gameplay_row("2025-03-01", player=99, nickname="shared"),
    make_gameplay_row(player=6, nickname="reused"),
    make_gameplay_row("2024-12-31", player=99, nickname="reused"),
    make_gameplay_row(player=7),
    make_gameplay_row(
        "2025-12-02", player=7, bet=900, site_id="SITE13", category_id="TABLE"
    ),
    make_gameplay_row(
        "2025-02-02",
        player=7,
        bet=500,
        general_game_type="STUDIO_B",
        category_id="WHEEL",
    ),
    make_gameplay_row(player=8),
    make_gameplay_row(player=9, ggpass_id="u-8"),
    make_gameplay_row(player=99),
]


@pytest.fixture(scope="module")
def weeks_of(spark):
    tables = make_table_dfs(
        spark,
        {
            **make_eligible_player_tables(*range(1, 10)),
            "game_rtp": RTP_ROWS,
            "gameplay": GAMEPLAY_ROWS,
        },
    )
    rows = weekly_kpi(tables, SCOPE).collect()
    return lambda user, *columns: sorted(
        tuple(row[name] for name in columns)
        for row in rows
        if row.ggpass_id == f"u-{user}"
    )


def test_theo_win_uses_per_game_rtp(weeks_of):
    assert weeks_of(1, "cid", "bet", "theo_win", "days_played") == [("u1", 150, 5, 1)]


def test_null_latest_rtp_falls_back_to_default_not_previous_rtp(weeks_of):
    assert weeks_of(2, "theo_win") == [(4,)]


def test_weeks_start_on_monday_and_exclude_days_before_scope(weeks_of):
    assert weeks_of(3, "game_week") == [(date(2025, 12, day),) for day in (1, 8, 29)]


def test_excludes_week_with_fully_reversed_bets(weeks_of):
    assert weeks_of(4) == []


def test_excludes_shared_nickname_rows_but_keeps_player(weeks_of):
    assert weeks_of(5, "bet", "days_played") == [(7, 1)]


def test_ignores_nickname_use_before_history_start(weeks_of):
    assert weeks_of(6, "bet") == [(100,)]


def test_profile_top_category_and_metrics_use_separate_filters(weeks_of):
    assert weeks_of(7, "site_id", "top_category", "bet") == [("SITE13", "WHEEL", 100)]


def test_user_with_two_players_has_two_rows_per_week(weeks_of):
    assert weeks_of(8, "nickname") == [("nick8",), ("nick9",)]


def test_excludes_unregistered_player(weeks_of):
    assert weeks_of(99) == []


def test_clean_lines_matches_reference_sql(spark, awkward_dir):
    raw_df = Warehouse(spark, awkward_dir).table("weekly_export")
    assert_matches_sql(clean_lines(raw_df), CLEAN_LINES_SQL, awkward_dir)


def test_user_features(spark):
    columns = ("line_no", "ggpass_id", "theo_win", "days_played", "brand_id", "site_id")
    rows = [
        (9, "two weeks", "30", "3", "B", "S2"),
        (3, "two weeks", "30", "1", "", "S1"),
        (2, "two weeks", "unreadable", "1", "X", "X"),
        (4, "at the threshold", "10", "abc", None, None),
        (5, "just below", "9.99", "1", None, None),
        (6, "", "500", "1", None, None),
    ]
    raw_df = make_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], **WEEKLY_EXPORT
    )
    users = {
        row.ggpass_id: row
        for row in build_user_features(clean_lines(raw_df), 10).collect()
    }

    assert set(users) == {"two weeks", "at the threshold"}
    user = users["two weeks"]
    assert (user.avg_weekly_theo_win, user.avg_weekly_days_played) == (30, 2)
    assert (user.avg_weekly_adt, user.overall_adt) == (20, 15)
    assert (user.brand_id, user.site_id) == ("B", "S1")
    assert users["at the threshold"].overall_adt == 0
