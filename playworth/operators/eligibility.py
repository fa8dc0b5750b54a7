"""Contact eligibility based on consent, responsible-gaming limits, flags, status and wallet.

Functions take ``tables``, a mapping from the names in :data:`ACCOUNT_TABLES` to DataFrames. A
*registration* is a row of ``players``: one player with one brand.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.config import ContactRules
from playworth.functions.dates import timestamp_ntz_literal
from playworth.operators.consent import filter_consent_scope
from playworth.operators.joins import join_dimension, union_by_name
from playworth.operators.versions import (
    ACCOUNTS,
    CONSENT,
    GAME_LIMITS,
    HISTORIES,
    LINK_COLUMNS,
    HistorySpec,
    get_latest_per_key,
)

ACCOUNT_TABLES = ("players", *(history.name for history in HISTORIES))

# Player-protection checks, keyed by the history table they read.
_RESTRICTIONS = {
    GAME_LIMITS: ("game_limit",),
    ACCOUNTS: ("self_exclusion", "promotions"),
}

Tables = Mapping[str, DataFrame]


def build_eligibility_checks(rules: ContactRules = ContactRules()) -> dict[str, Column]:
    """Return the six checks a registration must pass, keyed by name and in order.

    No check evaluates to null. Permissions must be explicit, so consent, status and wallet fail on
    a missing value. Restrictions must also be explicit, so the other three pass on a missing value.
    """
    has_limit = reduce(
        or_, [F.col(limit_col).eqNullSafe(True) for limit_col in GAME_LIMITS.values]
    )
    return {
        "consent": F.col("is_marketing_consent").eqNullSafe(True),
        "game_limit": ~has_limit,
        "self_exclusion": ~F.col("is_self_excluded").eqNullSafe(True),
        "promotions": ~F.col("is_promotion_enabled").eqNullSafe(False),
        "status": F.col("status").eqNullSafe(rules.active_status),
        "wallet": F.col("is_active").eqNullSafe(True),
    }


def filter_relevant_versions(
    versions: DataFrame, history: HistorySpec, rules: ContactRules
) -> DataFrame:
    """Drop versions with a null key, and limit consent to the campaign's channel and product."""
    valid_versions = versions.where(F.isnotnull(history.key))
    return (
        filter_consent_scope(valid_versions, rules)
        if history is CONSENT
        else valid_versions
    )


def get_latest_records(
    tables: Tables, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Return the latest version per key from all five history tables, batch or streaming.

    Each row holds one struct per history for a ``key``, and ``link`` names the ``players`` column
    it joins to. Under strict rules there is one row per ``brandid``. This lets histories with the
    same join key share one shuffle and one join.
    """
    versions = union_by_name(
        filter_relevant_versions(tables[history.name], history, rules).select(
            F.lit(history.link).alias("link"),
            F.col(history.key).alias("key"),
            F.col(history.brand).alias("brandid"),
            history.version().alias(history.name),
        )
        for history in HISTORIES
    )
    return versions.groupBy(*get_record_key(rules)).agg(
        *[F.min(history.name).alias(history.name) for history in HISTORIES]
    )


def get_record_key(rules: ContactRules) -> list[str]:
    """Return the columns that uniquely identify a row of :func:`get_latest_records`."""
    return ["link", "key", *_brand_key(rules)]


def join_latest_records(
    players: DataFrame, records: DataFrame, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Join the output of :func:`get_latest_records` to each registration and add ``is_eligible``.

    A record applies only if its brand matches the registration's; there is no fallback to older
    versions. Under strict rules, limits and account flags apply across all brands.
    """
    state = players
    for join_key in LINK_COLUMNS:
        key_records = records.where(F.col("link") == join_key).select(
            F.col("key").alias(join_key),
            *_brand_key(rules),
            *[history.name for history in HISTORIES if history.link == join_key],
        )
        state = join_dimension(state, key_records, [join_key, *_brand_key(rules)])
    value_cols = {}
    for history in HISTORIES:
        record = F.col(history.name)
        brand_matches = record[history.brand] == F.col("brandid")
        value_cols |= {
            name: F.when(brand_matches, record[name]) for name in history.values
        }
    if rules.strict:
        strictest_flags = _aggregate_strictest_flags(records)
        state = join_dimension(state, strictest_flags, ["gpid"])
        value_cols |= {
            name: F.col(name) for name in strictest_flags.drop("gpid").columns
        }
    is_eligible = reduce(
        and_, build_eligibility_checks(rules).values(), F.isnotnull("gpid")
    )
    enriched = state.withColumns(value_cols).select(*players.columns, *value_cols)
    return enriched.withColumn("is_eligible", is_eligible)


def build_registration_state(
    tables: Tables, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Return distinct registrations with their current consent, limits, flags, status and wallet."""
    return join_latest_records(
        tables["players"].distinct(), get_latest_records(tables, rules), rules
    )


def eligible_players(tables: Tables, rules: ContactRules = ContactRules()) -> DataFrame:
    """Return the ``gp_id`` of each player with a registration that passes all checks."""
    state = join_latest_records(
        tables["players"], get_latest_records(tables, rules), rules
    )
    return state.where("is_eligible").select(F.col("gpid").alias("gp_id")).distinct()


def get_active_restrictions(tables: Tables) -> DataFrame:
    """Return every active limit, self-exclusion and promotion opt-out per player and brand."""
    checks = build_eligibility_checks()
    restriction_dfs = []
    for history, check_names in _RESTRICTIONS.items():
        versions = tables[history.name].where(F.isnotnull("gp_id"))
        latest = get_latest_per_key(
            versions, ["gp_id", history.brand], history.time, history.values
        )
        failed_checks = F.array_compact(
            F.array(*[F.when(~checks[name], name) for name in check_names])
        )
        restriction_dfs.append(
            latest.select(
                "gp_id",
                F.col(history.brand).alias("brand_id"),
                F.explode(failed_checks).alias("restriction"),
                F.col(history.time).alias("version_time"),
            )
        )
    return union_by_name(restriction_dfs)


def find_restriction_leaks(
    tables: Tables, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Find the active restrictions of players who are still eligible under ``rules``."""
    return join_dimension(
        get_active_restrictions(tables),
        eligible_players(tables, rules),
        ["gp_id"],
        "left_semi",
    )


def build_eligibility_funnel(
    tables: Tables, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Count the players remaining after, and removed by, each eligibility check.

    Each player is counted by the registration that gets furthest through the funnel; checks passed
    under different brands are not combined.
    """
    check_names = list(build_eligibility_checks(rules))
    first_failed_step = F.coalesce(
        *[F.when(~F.col(name), step) for step, name in enumerate(check_names, 1)],
        F.lit(len(check_names) + 1),
    )
    players = (
        _evaluate_checks(tables, rules)
        .groupBy("gp_id")
        .agg(F.max(first_failed_step).alias("stop"))
    )
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(name).alias("rule_name"),
            F.count_if(F.col("stop") > step).alias("players_left"),
            F.count_if(F.col("stop") == step).alias("players_removed"),
        )
        for step, name in enumerate(["registered", *check_names])
    ]
    return players.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def build_suppression_list(
    tables: Tables, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Return ineligible registered players, with every check that any of their registrations fail."""
    check_names = list(build_eligibility_checks(rules))
    return (
        _evaluate_checks(tables, rules)
        .groupBy("gp_id")
        .agg(
            F.concat_ws(
                ",", *[F.when(~F.bool_and(name), name) for name in check_names]
            ).alias("reasons"),
            F.count("*").alias("registrations"),
            F.bool_or(reduce(and_, map(F.col, check_names))).alias("is_eligible"),
        )
        .where(~F.col("is_eligible"))
        .drop("is_eligible")
    )


def compute_audience_changes(
    tables: Tables, snapshot_time: datetime, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Return the players ``added`` to or ``removed`` from the audience since ``snapshot_time``."""
    snapshot_tables = dict(tables)
    for history in HISTORIES:
        in_snapshot = F.isnull(history.time) | (
            F.col(history.time) < timestamp_ntz_literal(snapshot_time)
        )
        snapshot_tables[history.name] = tables[history.name].where(in_snapshot)
    previous = eligible_players(snapshot_tables, rules).withColumn(
        "before", F.lit(True)
    )
    current = eligible_players(tables, rules).withColumn("now", F.lit(True))
    change_type = F.when(F.isnull("before"), "added").when(F.isnull("now"), "removed")
    return (
        previous.join(current, "gp_id", "full")
        .select("gp_id", change_type.alias("change_type"))
        .dropna()
    )


def _brand_key(rules: ContactRules) -> list[str]:
    return ["brandid"] if rules.strict else []


def _aggregate_strictest_flags(records: DataFrame) -> DataFrame:
    """Return each player's most restrictive limit and account flags across all brands."""
    return (
        records.where(F.col("link") == "gpid")
        .groupBy(F.col("key").alias("gpid"))
        .agg(
            *[
                F.bool_or(f"game_limits.{limit_col}").alias(limit_col)
                for limit_col in GAME_LIMITS.values
            ],
            F.bool_or("accounts.is_self_excluded").alias("is_self_excluded"),
            F.bool_and("accounts.is_promotion_enabled").alias("is_promotion_enabled"),
        )
    )


def _evaluate_checks(tables: Tables, rules: ContactRules) -> DataFrame:
    """Return one row per distinct registration, with ``gp_id`` and a boolean column per check."""
    check_cols = [
        check.alias(name) for name, check in build_eligibility_checks(rules).items()
    ]
    registrations = build_registration_state(tables, rules).where(F.isnotnull("gpid"))
    return registrations.select(F.col("gpid").alias("gp_id"), *check_cols)
