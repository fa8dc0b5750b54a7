"""Builders for small test warehouses. All players, nicknames and amounts are synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from playworth.sources.schemas import INGESTED_GAMEPLAY, TABLES
from tests.helpers import make_arrow_table, make_df

STORED_SCHEMAS = {**TABLES, "gameplay": INGESTED_GAMEPLAY}

EDGE_CASE_TEXTS = [
    "",
    " ",
    " pad ",
    "a,b",
    '"quoted"',
    "back\\slash",
    "two\nlines",
    "é",
    "é",
    "🎲",
    "￮",
]

_BRANDS = ["A"] * 8 + ["B", "a"]
_SITES = ["SITE01"] * 4 + ["SITE02", "SITE12", "SITE13", "site01", "SITE01 "]
_CATEGORIES = ["SLOT", "TABLE", "WHEEL", ""]
_GAMES = [f"game{number}" for number in range(12)]
_PLAYERS = range(1, 61)

# Use few distinct timestamps to force version ties; some fall on or near midnight.
_TIMESTAMPS = [
    datetime(2024, 6, 1, 12),
    datetime(2025, 1, 1),
    datetime(2025, 9, 7, 0, 30),
    datetime(2025, 12, 8),
    datetime(2025, 12, 8, 0, 0, 0, 1),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    datetime(2026, 1, 12, 9),
    datetime(2026, 2, 1),
]
_DAYS = [
    date(1, 1, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 9, 7),
    *(
        date(2025, 11, 30) + timedelta(days=offset)
        for offset in (0, 1, 2, 7, 8, 9, 31, 32, 35, 36, 44)
    ),
]
_VALID_AMOUNT_STRINGS = [
    "10",
    "9.9",
    "10.1",
    "250.5",
    "1,234.5",
    " 33 ",
    "1.5E+2",
    "+.5",
    "7.",
    "-20",
    "64",
]
# Synthetic values, deliberately malformed for the tests.
_INVALID_AMOUNT_STRINGS = [
    "",
    "NA",
    " nan ",
    "#VALUE!",
    "inf",
    "41f",
    "1e999",
    "5\n",
    "\t5",
    ",",
    "٣",
    "0x10",
]


def write_table_file(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, STORED_SCHEMAS[table_name]), path)


def write_warehouse(folder, tables):
    """Write all twelve tables, empty unless rows are given, and return the folder's path."""
    for name in STORED_SCHEMAS:
        write_table_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_table_dfs(spark, tables):
    return {
        name: make_df(spark, rows, **STORED_SCHEMAS[name])
        for name, rows in tables.items()
    }


def make_eligible_player_tables(*player_ids):
    """Build account tables in which the given players (all brand A) pass every contact rule."""
    updated_at = datetime(2025, 1, 1)
    return {
        "players": [(100 + player, player, 200 + player, "A") for player in player_ids],
        "consent": [
            (100 + player, "A", "Casino", "Email", True, updated_at)
            for player in player_ids
        ],
        "game_limits": [],
        "accounts": [],
        "account_status": [
            (player, "A", "ACTIVE", updated_at) for player in player_ids
        ],
        "wallets": [(200 + player, "A", True, updated_at) for player in player_ids],
    }


def make_gameplay_row(day="2025-12-01", player=1, bet=100, **overrides):
    """Build a gameplay row in the standard campaign scope, then apply column ``overrides``."""
    return {
        "aggregated_at": day and date.fromisoformat(day),
        "gp_id": player,
        "ggpass_id": f"u-{player}",
        "nickname": f"nick{player}",
        "brand_id": "A",
        "site_id": "SITE01",
        "category_id": "SLOT",
        "game_type": "game0",
        "general_game_type": "STUDIO_A",
        "bet": None if bet is None else Decimal(bet),
        "ggr": Decimal(1),
        **overrides,
    }


def generate_edge_case_tables(seed):
    """Generate random low-cardinality tables with nulls, ties, duplicates and edge-case values."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_rows(num_rows, make_row, null_rate=0.04):
        rows = [
            tuple(
                None if rng.random() < null_rate else value
                for value in make_row(choice(_PLAYERS))
            )
            for _ in range(num_rows)
        ]
        rows += rng.sample(rows, num_rows // 10)
        return rng.sample(rows, len(rows))

    def random_bool(probability):
        return rng.random() < probability

    def random_user_id(player):
        return (
            choice([f"u-{player // 2}", "", "007"])
            if random_bool(0.05)
            else f"u-{player}"
        )

    def random_gameplay_row(player):
        player = 1 if random_bool(0.3) else player
        day = choice(_DAYS[:11] if player % 3 == 0 else _DAYS)
        return (
            day,
            player,
            random_user_id(player),
            (
                choice([*EDGE_CASE_TEXTS, "Guest", f"nick{player + 1}"])
                if random_bool(0.03)
                else f"nick{player}"
            ),
            choice(_BRANDS),
            choice(_SITES),
            choice(_CATEGORIES),
            choice([*_GAMES, "unlisted"]),
            choice(["STUDIO_A"] * 5 + ["STUDIO_B", "STUDIO_B", "studio_a"]),
            Decimal(
                choice(["0", "250", "250", "-250", "0.00001", "1000", "12345.67891"])
            ),
            Decimal(choice(["-3.1234567", "0", "8"])),
            datetime.combine(day, time())
            + timedelta(hours=choice([30, 47.99, 48, 900])),
        )

    def random_export_row(player):
        return (
            choice(
                ["2025-12-01"] * 4
                + ["2026-02-30", "2026-1-5", " 2026-01-05", "0000-01-01", ""]
            ),
            random_user_id(player),
            choice([f"u{player}", ""]),
            choice(EDGE_CASE_TEXTS),
            choice(_BRANDS),
            choice(_SITES),
            choice(_CATEGORIES),
            choice(["1", ""]),
            "0",
            choice(
                _INVALID_AMOUNT_STRINGS if random_bool(0.2) else _VALID_AMOUNT_STRINGS
            ),
            choice(
                _INVALID_AMOUNT_STRINGS
                if random_bool(0.1)
                else ["1", "2.0", " 3", "7", "8", "0", "1,0", "-1"]
            ),
        )

    def random_cohort_row(player):
        edge_values = [math.nan, math.inf, -math.inf, 0.0, -5.0, 10.0, 100.0]
        return (
            random_user_id(player),
            choice([3, 3, 0, 1, 1, 9, -2]),
            choice([0, 5, 15, 15, 125]),
            (
                choice(edge_values)
                if random_bool(0.2)
                else round(10 ** rng.uniform(0.8, 3.2), 3)
            ),
            (
                choice(edge_values[:4])
                if random_bool(0.1)
                else choice([1.0, 1.0, 1.5, 2.0, 7 / 3, 3.0, 4.25, 6.0])
            ),
            choice([*_BRANDS, "B", "B", ""]),
            choice(_SITES),
            choice(EDGE_CASE_TEXTS),
        )

    def random_offer_row(player):
        sent_at = choice([datetime(1, 3, 1), *_TIMESTAMPS[3:8]])
        is_control = random_bool(0.25)
        redeemed_at = (
            sent_at + timedelta(hours=5)
            if not is_control and random_bool(0.4)
            else None
        )
        amount = 0 if is_control else choice([0, 5, 25])
        cash = Decimal(choice(["0", "7.25"]))
        return (random_user_id(player), sent_at, is_control, amount, redeemed_at, cash)

    def random_trial_row(player):
        theo = Decimal(rng.randrange(10**7)) / 10**5
        cash = Decimal(choice(["0", "7.25"]))
        return (
            random_user_id(player),
            choice(_TIMESTAMPS[3:8]),
            choice([0, 10, 80]),
            choice(range(8)),
            theo,
            cash,
        )

    def generate_history_rows(num_rows, key_offset, make_values):
        return generate_rows(
            num_rows,
            lambda p: (
                key_offset + p,
                choice(_BRANDS),
                *make_values(),
                choice(_TIMESTAMPS),
            ),
        )

    def random_consent_values():
        return (
            choice(["Casino"] * 4 + ["CASINO"]),
            choice(["Email"] * 4 + ["SMS"]),
            random_bool(0.9),
        )

    def random_rtp_row(_):
        return (
            choice(_GAMES),
            Decimal(choice(["0.96", "0.9", "0.9731", "1.01"])),
            choice(_TIMESTAMPS),
        )

    gameplay = generate_rows(1500, random_gameplay_row)
    reloaded_rows = [
        (*row[:-1], choice(_TIMESTAMPS)) for row in rng.sample(gameplay, 100)
    ]
    return {
        "players": generate_rows(110, lambda p: (100 + p, p, 200 + p, choice(_BRANDS))),
        "consent": generate_history_rows(400, 100, random_consent_values),
        "game_limits": generate_history_rows(
            60, 0, lambda: (random_bool(0.1), random_bool(0.1), random_bool(0.1))
        ),
        "accounts": generate_history_rows(
            150, 0, lambda: (random_bool(0.15), random_bool(0.95))
        ),
        "account_status": generate_history_rows(
            200, 0, lambda: [choice(["ACTIVE"] * 20 + ["CLOSED", "active"])]
        ),
        "wallets": generate_history_rows(200, 200, lambda: [random_bool(0.95)]),
        "game_rtp": generate_rows(40, random_rtp_row, null_rate=0.15),
        "gameplay": rng.sample(
            gameplay + reloaded_rows, len(gameplay) + len(reloaded_rows)
        ),
        "weekly_export": [
            (2 + 3 * i, *row)
            for i, row in enumerate(generate_rows(300, random_export_row))
        ],
        "cohort": [
            (row[0], 5 * i, *row[1:])
            for i, row in enumerate(generate_rows(150, random_cohort_row))
        ],
        "bonus_offers": [
            (i, *row) for i, row in enumerate(generate_rows(200, random_offer_row))
        ],
        "bonus_trials": [
            (i, *row) for i, row in enumerate(generate_rows(150, random_trial_row))
        ],
    }
