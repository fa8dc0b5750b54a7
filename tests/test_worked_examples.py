"""Test named queries on small synthetic datasets against hand-computed results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from playworth.queries import (
    audience,
    audits,
    clusters,
    compliance,
    economics,
    extraction,
    offers,
    reports,
    segmentation,
)
from tests.helpers import collect_sorted
from tests.warehouses import (
    make_eligible_player_tables,
    make_gameplay_row,
    write_warehouse,
)

DEC_1 = date(2025, 12, 1)
DEC_8 = date(2025, 12, 8)
JAN_5 = date(2026, 1, 5)
SENT_AT = datetime(2026, 1, 5, 9)

parse_timestamp = datetime.fromisoformat


@pytest.fixture
def result(spark, tmp_path):
    """Run a query on the given tables and return sorted rows, with floats in ``pytest.approx``."""

    def run(query, **tables):
        rows = collect_sorted(query(spark, write_warehouse(tmp_path, tables)))
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run


def make_consent_row(player, opted_in, timestamp, channel="Email"):
    return (
        player,
        "A",
        "Casino",
        channel,
        opted_in,
        timestamp and parse_timestamp(timestamp),
    )


def make_exclusion_row(player, excluded, timestamp, brand="A"):
    return (player, brand, excluded, True, timestamp and parse_timestamp(timestamp))


def make_cohort_rows(*users):
    """Build cohort rows from (user, tier, bonus, weekly theo, weekly days[, brand]) tuples."""
    return [
        (user, row_no, *values, *[None] * (7 - len(values)))
        for row_no, (user, *values) in enumerate(users)
    ]


def make_offer_rows(*rows):
    """Build offer rows for one mailing from (user, is_control, bonus, claimed, cash) tuples."""
    return [
        (offer_id, user, SENT_AT, is_control, bonus, SENT_AT if claimed else None, cash)
        for offer_id, (user, is_control, bonus, claimed, cash) in enumerate(rows)
    ]


def test_audience_changes(result):
    consent = [
        *[make_consent_row(player, True, "2025-06-01") for player in (101, 103, 104)],
        make_consent_row(101, False, "2026-01-01"),
        make_consent_row(102, True, "2026-01-01"),
        make_consent_row(103, False, "2026-01-02"),
        make_consent_row(103, True, "2026-01-03"),
    ]
    tables = make_eligible_player_tables(1, 2, 3, 4) | {"consent": consent}
    assert result(audience.audience_changes, **tables) == [(1, "removed"), (2, "added")]


CONSENT_HISTORY = [
    make_consent_row(1, True, "2024-12-30"),
    make_consent_row(1, True, "2025-01-01"),
    make_consent_row(1, True, "2025-01-03"),
    make_consent_row(1, False, "2025-01-03"),
    make_consent_row(1, None, "2025-01-04"),
    make_consent_row(1, True, None),
    make_consent_row(2, True, "2025-01-02 23:59"),
]


def test_consent_periods(result):
    assert result(audience.consent_periods, consent=CONSENT_HISTORY) == [
        (
            1,
            "Casino",
            "Email",
            parse_timestamp("2024-12-30"),
            parse_timestamp("2025-01-03"),
            True,
        ),
        (1, "Casino", "Email", parse_timestamp("2025-01-03"), None, False),
        (2, "Casino", "Email", parse_timestamp("2025-01-02 23:59"), None, True),
    ]


def test_daily_consent_reach(result):
    daily_rows = result(audience.daily_consent_reach, consent=CONSENT_HISTORY)
    assert [row[3:] for row in daily_rows] == [
        (1, 0, 0),
        (2, 1, 0),
        (1, 0, 1),
        *[(1, 0, 0)] * 393,
    ]
    assert (daily_rows[0][0], daily_rows[-1][0]) == (
        date(2025, 1, 1),
        date(2026, 1, 31),
    )


def test_eligibility_periods(result):
    tables = {
        "players": [(101, 1, 201, "A"), (111, 1, 201, "A"), (102, 2, 202, "A")],
        "consent": [
            make_consent_row(101, True, None),
            make_consent_row(101, False, "2025-02-01"),
            make_consent_row(111, True, "2025-02-01"),
        ],
        "accounts": [
            make_exclusion_row(1, True, "2025-03-01"),
            make_exclusion_row(1, True, "2025-04-01", "B"),
        ],
        "account_status": [(1, "A", "ACTIVE", None)],
        "wallets": [(201, "A", True, None)],
    }
    assert result(audience.eligibility_periods, **tables) == [
        (1, parse_timestamp("2025-04-01"), None, None),
        (1, None, parse_timestamp("2025-03-01"), "consent,self_exclusion"),
    ]


def test_provider_audiences(result):
    gameplay = [
        make_gameplay_row(player=1, bet=1000),
        make_gameplay_row(player=2, bet=250),
        make_gameplay_row("2025-12-02", player=2, bet=250),
        make_gameplay_row(player=3, bet=249),
        make_gameplay_row(player=1, bet=250, general_game_type="STUDIO_B"),
        make_gameplay_row(player=3, bet=1, general_game_type="STUDIO_C"),
    ]
    assert result(
        extraction.provider_audiences,
        **make_eligible_player_tables(1, 2, 3),
        gameplay=gameplay,
    ) == [
        ("STUDIO_A", 3, 2, 1, 20, 12),
        ("STUDIO_B", 1, 1, 0, 10, 3),
        ("STUDIO_C", 1, 0, 0, None, None),
    ]


def test_lapsed_users(result):
    gameplay = [
        *[
            make_gameplay_row(player=player, bet=bet)
            for player, bet in ((1, 250), (2, 250), (3, 249))
        ],
        make_gameplay_row("2026-01-04", player=1, site_id="SITE16"),
        make_gameplay_row("2026-01-20", player=1, bet=0),
        make_gameplay_row("2026-01-05", player=2, site_id="SITE16"),
    ]
    lapsed = result(
        extraction.lapsed_users,
        **make_eligible_player_tables(1, 2, 3),
        gameplay=gameplay,
    )
    assert lapsed == [("u-1", 10, 1, date(2026, 1, 4), 28)]


def test_play_while_self_excluded(result):
    accounts = [
        make_exclusion_row(1, True, "2025-12-01 08:00"),
        make_exclusion_row(1, False, "2025-12-01 08:00"),
        make_exclusion_row(1, False, "2025-12-04"),
        make_exclusion_row(2, True, None),
    ]
    gameplay = [make_gameplay_row(f"2025-12-0{day}") for day in (1, 2, 2, 3, 4)]
    gameplay += [
        make_gameplay_row("2025-12-02", bet=0),
        make_gameplay_row("2025-12-02", brand_id="B"),
        make_gameplay_row(player=2),
    ]
    breaches = result(
        compliance.play_while_self_excluded, accounts=accounts, gameplay=gameplay
    )
    assert breaches == [(1, "A", 3, 2, 300, date(2025, 12, 2), date(2025, 12, 3))]


def test_scrub_cohort(result):
    player_user_pairs = [(1, "all"), (1, "some"), (9, "some"), (9, "none")]
    gameplay = [
        make_gameplay_row(None, player, ggpass_id=user)
        for player, user in player_user_pairs
    ]
    cohort = make_cohort_rows(
        *[(user,) for user in ("all", "all", "some", "none", "new", None)]
    )
    assert result(
        compliance.scrub_cohort,
        **make_eligible_player_tables(1),
        gameplay=gameplay,
        cohort=cohort,
    ) == [
        ("all", 1, 1, "clear"),
        ("new", 0, 0, "unknown"),
        ("none", 1, 0, "blocked"),
        ("some", 2, 1, "mixed"),
    ]


def test_offers_to_self_excluded_include_null_control_flag(result):
    tables = {
        "accounts": [
            make_exclusion_row(1, True, "2026-01-05", "B"),
            make_exclusion_row(2, True, "2026-01-05 00:01"),
        ],
        "gameplay": [make_gameplay_row(player=1), make_gameplay_row(player=2)],
        "bonus_offers": make_offer_rows(
            ("u-1", False, 10, False, None),
            ("u-1", None, None, True, None),
            ("u-1", None, 20, False, None),
            ("u-1", None, 0, False, None),
            ("u-1", True, 0, False, None),
            ("u-2", False, 10, True, 5),
        ),
    }
    assert result(compliance.offers_to_self_excluded, **tables) == [
        (0, "u-1", JAN_5, 10, False, 1),
        (1, "u-1", JAN_5, None, True, 1),
        (2, "u-1", JAN_5, 20, False, 1),
    ]


def test_repeated_bonus_claims_include_users_who_never_played(result):
    gameplay = [
        make_gameplay_row(player=1, nickname="twin"),
        make_gameplay_row(player=2, nickname="twin"),
        make_gameplay_row(player=3),
    ]
    claims = make_offer_rows(
        ("u-1", False, 10, True, 4),
        ("u-2", None, 10, True, None),
        ("u-3", False, 10, True, 1),
        ("u-3", False, 10, False, None),
        *[("absent", False, 10, True, 3)] * 2,
        ("absent too", False, 10, True, 3),
    )
    assert result(
        compliance.repeated_bonus_claims, gameplay=gameplay, bonus_offers=claims
    ) == [
        (JAN_5, 1, 2, "u-1", 2, 2, 4),
        (JAN_5, None, 0, "absent", 2, 1, 6),
    ]


def test_kpi_rollup(result):
    gameplay = [
        make_gameplay_row(),
        make_gameplay_row(site_id=None),
        make_gameplay_row("2025-12-08", 2, None),
        make_gameplay_row(None),
    ]
    assert result(reports.kpi_rollup, gameplay=gameplay) == [
        ("brand", DEC_1, "A", None, 200, 2, 8, 1),
        ("brand", DEC_8, "A", None, None, 1, None, 1),
        ("site", DEC_1, "A", "SITE01", 100, 1, 4, 1),
        ("site", DEC_1, "A", None, 100, 1, 4, 1),
        ("site", DEC_8, "A", "SITE01", None, 1, None, 1),
        ("total", None, None, None, 200, 3, 8, 2),
        ("week", DEC_1, None, None, 200, 2, 8, 1),
        ("week", DEC_8, None, None, None, 1, None, 1),
    ]


def test_game_hold_report(result):
    rtp_rows = [("game0", Decimal("0.9"), None), ("game1", None, None)]
    gameplay = [
        make_gameplay_row(),
        make_gameplay_row(player=2),
        make_gameplay_row(ggr=None),
        make_gameplay_row(game_type="game1"),
    ]
    gameplay.append(make_gameplay_row(bet=0, game_type=None))
    assert result(reports.game_hold_report, gameplay=gameplay, game_rtp=rtp_rows) == [
        ("game0", "listed", 2, 200, 2, 20, 0.01, 0.1),
        ("game1", "null_rate", 1, 100, 1, 4, 0.01, 0.04),
        (None, "unlisted", 1, 0, 1, 0, None, None),
    ]


def test_theo_at_historic_rtp(result):
    rtp_rows = [
        ("game0", Decimal("0.8"), parse_timestamp("2025-12-02")),
        ("game0", Decimal("0.9"), parse_timestamp("2025-12-03 00:01")),
    ]
    gameplay = [make_gameplay_row(f"2025-12-0{day}") for day in (1, 2, 3, 4)]
    historic_theo = result(
        reports.theo_at_historic_rtp, gameplay=gameplay, game_rtp=rtp_rows
    )
    assert historic_theo == [(DEC_1, "STUDIO_A", 4, 3, 4 + 20 + 20 + 10, 40)]


def test_top_users_per_site(result):
    gameplay = [make_gameplay_row(player=player) for player in range(10, 21)]
    gameplay += [
        make_gameplay_row(player=30, bet=900),
        make_gameplay_row(player=31, bet=-500),
    ]
    assert result(reports.top_users_per_site, gameplay=gameplay) == [
        (DEC_1, "SITE01", 1, "u-30", 36, 0.45),
        *[(DEC_1, "SITE01", rank, f"u-{rank + 8}", 4, 0.05) for rank in range(2, 11)],
    ]


def test_theo_concentration(result):
    gameplay = [
        make_gameplay_row(player=player, bet=bet)
        for player, bet in enumerate((100, 700, 200, 0))
    ]
    assert result(reports.theo_concentration, gameplay=gameplay) == [
        (1, 1, 28, 28, 0.7),
        (34, 1, 8, 8, 0.9),
        (67, 1, 4, 4, 1),
    ]


def test_weekly_retention(result):
    gameplay = [
        make_gameplay_row(),
        make_gameplay_row("2025-12-07", 2),
        make_gameplay_row("2025-12-15"),
        make_gameplay_row("2025-12-08", 2, bet=0),
    ]
    gameplay.append(make_gameplay_row("2025-12-14", 3))
    assert result(reports.weekly_retention, gameplay=gameplay) == [
        (DEC_1, 0, 2, 2, 1),
        (DEC_1, 2, 2, 1, 0.5),
        (DEC_8, 0, 1, 1, 1),
    ]


def test_kmeans_baseline(result):
    cohort = make_cohort_rows(
        *[("u", 0, 0, *point) for point in ((99, 1), (999, 5), (999, 5), (999, 8))]
    )
    assert result(clusters.kmeans_baseline, cohort=cohort) == [
        (0, 2, 1, 1, 99, 1),
        (1, 1.7, 2, 0, None, 0),
        (2, 2.09, 3, 0, None, 0),
        (3, 3, 6, 3, 999, 3),
    ]


TWO_SEGMENT_COHORT = make_cohort_rows(
    ("a", 0, 50, 20, 1, "A"),
    ("b", 0, None, 20, 1, "B"),
    ("c", 0, 0, 200, 5, "B"),
    ("d", 0, 80, 800, 5, "B"),
)


def test_segment_personas(result):
    assert result(clusters.segment_personas, cohort=TWO_SEGMENT_COHORT) == [
        (0, "brand_id", "A", 1, 0.5, 2),
        (0, "brand_id", "B", 1, 0.5, 2 / 3),
        (0, "site_id", None, 2, 1, 1),
        (0, "top_category", None, 2, 1, 1),
        (3, "brand_id", "B", 2, 1, 4 / 3),
        (3, "site_id", None, 2, 1, 1),
        (3, "top_category", None, 2, 1, 1),
    ]


def test_offer_policy_comparison(result):
    assert result(offers.offer_policy_comparison, cohort=TWO_SEGMENT_COHORT) == [
        ("flat", 120, 19.8, (28 + 28 + 10 + 50) / 4, 3, 1),
        ("individual", 120, 19.8, (8 + 8) / 4, 0, 0),
        ("manual", 130, 21.45, (48 + 2 + 20) / 4, 1, 2),
        ("segment", 120, 19.8, (8 + 8 + 30 + 30) / 4, 1, 1),
    ]


def test_segment_migration(result):
    gameplay = [
        make_gameplay_row("2025-11-03", 1, 400),
        make_gameplay_row("2026-01-05", 1, 1),
        make_gameplay_row("2026-01-04", 2, 400),
    ]
    assert result(segmentation.segment_migration, gameplay=gameplay) == [
        (DEC_1, "c0", "idle", 1),
        (DEC_1, "idle", "c0", 1),
        (date(2026, 1, 1), "c0", "idle", 1),
        (date(2026, 1, 1), "idle", "low", 1),
    ]


def test_budgeted_audience(result):
    cohort = make_cohort_rows(
        ("best", 0, 10, 200, 2),
        ("best", 0, 1, 900, 1),
        ("too dear", 0, 20, 100, 1),
        ("would fit", 0, 5, 10, 1),
        ("worst", 0, 65, 65, 1),
        ("free", 0, 0, 500, 1),
    )
    assert result(offers.budgeted_audience, cohort=cohort) == [
        ("best", 1, 10, 100, 10, 10)
    ]


PRICED_COHORT = make_cohort_rows(
    ("a", 1, 10, 100, 1), ("b", 1, 30, 340, 3), ("b", 1, None, math.nan, None)
)


def test_roi_by_cluster(result):
    assert result(
        economics.roi_by_cluster,
        cohort=PRICED_COHORT + make_cohort_rows(("c", None, 0, 50, 0)),
    ) == [
        (1, 2, 110, 20, 66, 6.6, 59.4, 9),
        (None, 1, None, 0, None, 0, None, None),
    ]


def test_roi_sensitivity(result):
    grid = result(economics.roi_sensitivity, cohort=PRICED_COHORT)
    assert len(grid) == 60
    assert grid[0] == (10, 40, 25, 5.5, 1.6, 3.9, 3.9 / 1.6, 8 / 110)
    assert (30, 55, 100, 66, 6.6, 59.4, 9, 0.1) in grid


def test_observed_conversion_rates(result):
    offer_rows = make_offer_rows(
        ("a", False, 10, True, 12),
        ("b", False, 10, True, 0),
        ("c", False, 10, False, None),
        ("d", False, 20, False, 5),
        ("e", True, 10, True, 99),
    )
    assert result(economics.observed_conversion_rates, bonus_offers=offer_rows) == [
        (10, 3, 2, 1, 2 / 3, 0.5, 1.2, 0.6),
        (20, 1, 0, 0, 0, None, None, None),
        (None, 4, 2, 1, 0.5, 0.5, 1.2, 0.6),
    ]


# Per-user change in (days, theo win): treatment (2, 48) and (0, 0); control (-1, -4) and (0, 0).
EXPERIMENT_TABLES = {
    "bonus_offers": make_offer_rows(
        ("u-1", False, 10, True, 8),
        ("u-2", False, 20, True, None),
        ("u-3", True, 0, False, None),
        ("u-4", True, 0, False, None),
    ),
    "gameplay": [
        *[
            make_gameplay_row(day, 1, 400)
            for day in ("2026-01-05", "2026-01-05", "2026-01-11", "2026-01-12")
        ],
        *[make_gameplay_row(day, 3) for day in ("2025-12-28", "2025-12-29")],
    ],
}


def test_measured_campaign_lift(result):
    assert result(economics.measured_campaign_lift, **EXPERIMENT_TABLES) == [
        (JAN_5, 2, 2, 1.5, 26, 1.5)
    ]


def test_realised_mailing_roi_estimates_cost_of_unsettled_claim(result):
    standard_error = 2 * math.sqrt(24**2 + 2**2)
    realised_roi = result(economics.realised_mailing_roi, **EXPERIMENT_TABLES)
    assert realised_roi == [
        (JAN_5, 2, 52, standard_error, 1, 8 + 20 * 0.8, 28, 28 / 24)
    ]


def test_bonus_size_returns(result):
    outcomes = [
        ("u-1", 0, 1, 7, 0),
        ("u-1", 0, 1, 13, 0),
        ("u-1", 10, 2, 26, 0),
        ("u-1", 10, 3, 44, 10),
        ("u-1", 80, 4, 60, 70),
        ("u-1", 80, 7, 999, None),
        ("u-2", 10, 1, 5, 0),
    ]
    trial_rows = [
        (trial_id, user, SENT_AT, *values)
        for trial_id, (user, *values) in enumerate(outcomes)
    ]
    gameplay = [
        make_gameplay_row("2025-12-08", 1, 1000),
        make_gameplay_row("2026-01-05", 2, 9000),
    ]
    assert result(
        economics.bonus_size_returns, bonus_trials=trial_rows, gameplay=gameplay
    ) == [
        (0, 10, 1, None, None, None, None, False),
        (10, 10, 2, 1.5, 25, 20, 5, True),
        (10, 80, 1, 3, 50, -20, None, False),
    ]


def test_weekly_export_audit(result):
    # The malformed values are synthetic test data.
    valid_row = {
        "game_week": "2025-12-01",
        "ggpass_id": "u",
        "theo_win": "1,200",
        "days_played": " 7",
    }
    rows = [
        valid_row,
        valid_row,
        valid_row | {"cid": ""},
        valid_row | {"theo_win": "NA", "days_played": "0"},
        {
            "game_week": "2025-02-30",
            "ggpass_id": "",
            "theo_win": "41f",
            "days_played": "two",
        },
    ]
    numbered_rows = [row | {"line_no": line_no} for line_no, row in enumerate(rows, 1)]
    assert result(audits.weekly_export_audit, weekly_export=numbered_rows) == [
        (2, "repeated", None),
        (4, "days_out_of_range", "0"),
        (4, "theo_missing", "NA"),
        (5, "bad_week", "2025-02-30"),
        (5, "days_unreadable", "two"),
        (5, "no_user", ""),
        (5, "theo_unreadable", "41f"),
    ]


def test_source_key_audit(result):
    gameplay = [
        make_gameplay_row(),
        make_gameplay_row(player=9),
        make_gameplay_row(player=9),
        make_gameplay_row(player=None, game_type=None),
    ]
    tables = make_eligible_player_tables(1, 2) | {
        "gameplay": gameplay,
        "game_rtp": [("GAME0", None, None)],
    }
    assert result(audits.source_key_audit, **tables) == [
        ("account_status.gp_id", 2, 0, 0, 0, 0),
        ("accounts.gp_id", 0, 0, 0, 0, 2),
        ("consent.player_id", 2, 0, 0, 0, 0),
        ("game_limits.gp_id", 0, 0, 0, 0, 2),
        ("gameplay.game_type", 4, 1, 3, 1, 1),
        ("gameplay.gp_id", 4, 1, 2, 1, 1),
        ("wallets.account_id", 2, 0, 0, 0, 0),
    ]


def test_version_conflicts(result):
    consent = [
        *[
            make_consent_row(1, opted_in, "2025-02-01")
            for opted_in in (True, True, False, None)
        ],
        *[make_consent_row(2, opted_in, "2025-01-01") for opted_in in (True, False)],
        *[make_consent_row(2, True, "2025-02-01")] * 2,
        make_consent_row(2, False, "2025-02-01", "SMS"),
    ]
    wallets = [(7, "A", True, None), (7, "B", True, None)]
    assert result(audits.version_conflicts, consent=consent, wallets=wallets) == [
        ("consent", 1, parse_timestamp("2025-02-01"), 3),
        ("wallets", 7, None, 2),
    ]


def test_extract_reconciliation(result):
    gameplay = [
        make_gameplay_row(bet=1),
        make_gameplay_row("2025-11-30", bet=2, site_id=None),
        make_gameplay_row(bet=3, site_id="SITE13", general_game_type=None),
        make_gameplay_row(bet=4, general_game_type="studio_a"),
        make_gameplay_row(player=9, bet=5, nickname="shared"),
        make_gameplay_row(bet=6, nickname="shared"),
        make_gameplay_row("2025-12-08", bet=7),
        make_gameplay_row("2025-12-09", bet=-7),
    ]
    assert result(
        audits.extract_reconciliation,
        **make_eligible_player_tables(1),
        gameplay=gameplay,
    ) == [
        ("date", 1, 1, 2),
        ("ineligible", 1, 1, 5),
        ("kept", 1, 1, 1),
        ("nickname", 1, 1, 6),
        ("no_stake", 2, 1, 0),
        ("provider", 1, 1, 4),
        ("site", 1, 1, 3),
    ]
