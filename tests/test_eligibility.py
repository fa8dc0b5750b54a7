"""Tests for the contact eligibility rules."""

from datetime import datetime

import pytest

from playworth.config import ContactRules
from playworth.operators import eligibility
from playworth.sources.warehouse import Warehouse
from tests.helpers import collect_sorted
from tests.warehouses import make_eligible_player_tables, make_table_dfs

OLD = datetime(2025, 6, 1)
NEW = datetime(2025, 7, 1)
STRICT_RULES = ContactRules(strict=True)
KEY_OFFSETS = {"consent": 100, "wallets": 200}
EMAIL = ("Casino", "Email")

# Each case is (history table, rows to append, eligible under standard rules, eligible under strict
# rules), applied to an eligible player of brand A. None removes the player's rows from that table.
CASES = {
    "nothing else": ("accounts", [], True, True),
    "consent withdrawn": ("consent", [("A", *EMAIL, False, NEW)], False, False),
    "newer null consent": ("consent", [("A", *EMAIL, None, NEW)], False, False),
    "opted out of SMS": ("consent", [("A", "Casino", "SMS", False, NEW)], True, True),
    "untimed withdrawal": ("consent", [("A", *EMAIL, False, None)], True, True),
    "tied answers": (
        "consent",
        [("A", *EMAIL, True, NEW), ("A", *EMAIL, False, NEW)],
        False,
        False,
    ),
    "no consent": ("consent", None, False, False),
    "no status": ("account_status", None, False, False),
    "no wallet": ("wallets", None, False, False),
    "slot limit": ("game_limits", [("A", False, True, None, NEW)], False, False),
    "null limits": ("game_limits", [("A", None, None, None, NEW)], True, True),
    "limit under no brand": (
        "game_limits",
        [(None, True, None, None, NEW)],
        True,
        False,
    ),
    "null flags": ("accounts", [("A", None, None, NEW)], True, True),
    "self-excluded": ("accounts", [("A", True, True, NEW)], False, False),
    "exclusion lifted": (
        "accounts",
        [("A", True, True, OLD), ("A", False, True, NEW)],
        True,
        True,
    ),
    "exclusion hidden": (
        "accounts",
        [("A", True, True, OLD), ("B", False, True, NEW)],
        True,
        False,
    ),
    "promotions off": ("accounts", [("A", False, False, NEW)], False, False),
    "status hidden": ("account_status", [("B", "ACTIVE", NEW)], False, True),
    "status misspelt": ("account_status", [("A", "active", NEW)], False, False),
    "wallet closed": ("wallets", [("A", False, NEW)], False, False),
}


@pytest.fixture(scope="module")
def audiences(spark):
    """Return the eligible player IDs under standard and strict rules, with one player per case."""
    tables = {name: [] for name in eligibility.ACCOUNT_TABLES}
    for player_id, (table_name, versions, _, _) in enumerate(CASES.values()):
        player_tables = make_eligible_player_tables(player_id)
        key = KEY_OFFSETS.get(table_name, 0) + player_id
        player_tables[table_name] = (
            []
            if versions is None
            else player_tables[table_name] + [(key, *row) for row in versions]
        )
        for name, rows in player_tables.items():
            tables[name] += rows * 2
    return [
        [
            row.gp_id
            for row in eligibility.eligible_players(
                make_table_dfs(spark, tables), rules
            ).collect()
        ]
        for rules in (ContactRules(), STRICT_RULES)
    ]


@pytest.mark.parametrize(("player", "case"), list(enumerate(CASES)))
def test_contact_rules(audiences, player, case):
    assert [audience.count(player) for audience in audiences] == list(CASES[case][2:])


def test_each_channel_requires_separate_consent(spark):
    tables = make_eligible_player_tables(1, 2)
    tables["consent"].append((102, "A", "Poker", "SMS", True, NEW))
    rules = ContactRules(channel="SMS", product="Poker")
    assert collect_sorted(
        eligibility.eligible_players(make_table_dfs(spark, tables), rules)
    ) == [(2,)]


def test_funnel_suppression_list_and_leaks_match_strict_audience(spark, awkward_dir):
    tables = Warehouse(spark, awkward_dir).tables(eligibility.ACCOUNT_TABLES)
    eligible = collect_sorted(eligibility.eligible_players(tables, STRICT_RULES))
    suppressed = collect_sorted(
        eligibility.build_suppression_list(tables, STRICT_RULES), "gp_id"
    )
    funnel = collect_sorted(
        eligibility.build_eligibility_funnel(tables, STRICT_RULES),
        "step",
        "players_left",
    )

    assert sorted(eligible + suppressed) == collect_sorted(
        tables["players"].select("gpid").dropna().distinct()
    )
    assert funnel[-1] == (6, len(eligible))
    assert eligibility.find_restriction_leaks(tables, STRICT_RULES).isEmpty()
