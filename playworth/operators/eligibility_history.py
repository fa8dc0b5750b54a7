"""Eligibility periods per player, reconstructed from all five history tables.

Evaluating every registration at every timestamp would require joining versions to each other.
Instead, each version is converted to a *delta*, and state is a running sum of deltas: first of each
registration's bitmask of failed checks, then of the number of a player's registrations that fail
each check. Every step is range-partitioned, so a key with a very long history does not cause skew.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.config import ContactRules
from playworth.operators.eligibility import (
    Tables,
    build_eligibility_checks,
    filter_relevant_versions,
)
from playworth.operators.joins import union_by_name
from playworth.operators.ordered import RangePartitionedRows
from playworth.operators.versions import HISTORIES, LINK_COLUMNS, HistorySpec

# Eligibility checks by history table. Permission checks fail if the table has no matching record.
_CHECKS_BY_HISTORY = {
    "consent": ("consent",),
    "game_limits": ("game_limit",),
    "accounts": ("self_exclusion", "promotions"),
    "account_status": ("status",),
    "wallets": ("wallet",),
}
_CHECK_BITS = {
    name: 1 << index for index, name in enumerate(chain(*_CHECKS_BY_HISTORY.values()))
}
_NO_RECORDS_MASK = (
    _CHECK_BITS["consent"] | _CHECK_BITS["status"] | _CHECK_BITS["wallet"]
)
_COUNT_COLUMNS = ("passing", *_CHECK_BITS)
_REGISTRATION_KEY = (*LINK_COLUMNS, "brandid")


def build_eligibility_periods(
    tables: Tables, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Build each player's contiguous eligibility periods, with the failed checks in ``ended_by``.

    ``valid_from`` is null if versions with a null timestamp made the player eligible from the
    start. ``valid_to`` is exclusive, and null for an open period. Versions with the same timestamp
    apply together, and a period continues if eligibility moves between a player's registrations.
    """
    if rules.strict:
        raise ValueError("periods of eligibility follow the standard contact rules")
    player_deltas = _compute_player_deltas(_compute_registration_masks(tables, rules))
    running_sums = {f"{name}_now": F.col(name) for name in _COUNT_COLUMNS}
    is_eligible = F.col("passing_now") > 0
    was_eligible = F.col("passing_now") - F.col("passing") > 0
    reasons = F.concat_ws(
        ",", *[F.when(F.col(f"{name}_now") > 0, name) for name in _CHECK_BITS]
    )
    transitions = (
        RangePartitionedRows.of(player_deltas, ["instant"], ["gp_id"])
        .with_running_sums(**running_sums)
        .rows.where(is_eligible != was_eligible)
        .select(
            "gp_id",
            "instant",
            is_eligible.alias("begins"),
            F.struct(
                F.col("instant").alias("valid_to"), reasons.alias("ended_by")
            ).alias("turn"),
        )
    )
    periods = (
        RangePartitionedRows.of(transitions, ["instant"], ["gp_id"])
        .with_next("turn", "end")
        .rows
    )
    return periods.where("begins").select(
        "gp_id", F.col("instant").alias("valid_from"), "end.*"
    )


def _compute_mask_deltas(
    versions: DataFrame, history: HistorySpec, rules: ContactRules
) -> DataFrame:
    """Return the effective brand and its delta from the no-records mask, per key and timestamp."""
    checks = build_eligibility_checks(rules)
    check_names = _CHECKS_BY_HISTORY[history.name]
    failed_mask = sum(
        F.when(checks[name], 0).otherwise(_CHECK_BITS[name]) for name in check_names
    )
    mask_delta = failed_mask - sum(
        _CHECK_BITS[name] & _NO_RECORDS_MASK for name in check_names
    )
    return (
        filter_relevant_versions(versions, history, rules)
        .groupBy(F.col(history.key).alias("key"), F.col(history.time).alias("instant"))
        .agg(F.min(history.version()).alias("version"))
        .select("key", "instant", "version.*")
        .select(
            F.lit(history.name).alias("history"),
            F.lit(history.link).alias("link"),
            "key",
            "instant",
            F.struct(
                F.col(history.brand).alias("brandid"), mask_delta.alias("shift")
            ).alias("effect"),
        )
    )


def _compute_registration_masks(tables: Tables, rules: ContactRules) -> DataFrame:
    """Return each registration's bitmask ``before`` and ``after`` every change.

    Each registration also gets an initial row in which ``before`` is null.
    """
    mask_deltas = union_by_name(
        _compute_mask_deltas(tables[history.name], history, rules)
        for history in HISTORIES
    )
    retraction = F.struct("earlier.brandid", (-F.col("earlier.shift")).alias("shift"))
    changes = (
        RangePartitionedRows.of(mask_deltas, ["instant"], ["history", "key"])
        .with_previous("effect", "earlier")
        .rows.where(~F.col("effect").eqNullSafe(F.col("earlier")))
        .select("link", "key", "instant", F.inline(F.array("effect", retraction)))
        .where(F.col("shift") != 0)
    )
    registrations = (
        tables["players"]
        .where(F.isnotnull("gpid"))
        .select(*_REGISTRATION_KEY)
        .distinct()
    )
    join_keys = [
        F.struct(F.lit(name).alias("link"), F.col(name).alias("key"))
        for name in LINK_COLUMNS
    ]
    registration_deltas = (
        registrations.select("*", F.inline(F.array(*join_keys)))
        .join(changes, ["link", "key", "brandid"])
        .groupBy(*_REGISTRATION_KEY, "instant")
        .agg(F.sum("shift").alias("shift"))
    )
    ordered_deltas = RangePartitionedRows.of(
        registration_deltas, ["instant"], _REGISTRATION_KEY
    )
    cumulative = ordered_deltas.with_running_sums(net=F.col("shift"))
    mask_after = _NO_RECORDS_MASK + F.col("net")
    mask_changes = cumulative.rows.withColumns(
        {"before": mask_after - F.col("shift"), "after": mask_after}
    )
    return union_by_name(
        [mask_changes, registrations.withColumn("after", F.lit(_NO_RECORDS_MASK))]
    )


def _compute_player_deltas(masks: DataFrame) -> DataFrame:
    """Compute changes in each player's counts of ``passing`` registrations and per-check failures."""

    def count_matching(name: str, mask_col: str) -> Column:
        failed_mask = F.col(mask_col)
        condition = (
            failed_mask == 0
            if name == "passing"
            else failed_mask.bitwiseAND(_CHECK_BITS[name]) > 0
        )
        return F.count_if(condition)

    deltas = [
        (count_matching(name, "after") - count_matching(name, "before")).alias(name)
        for name in _COUNT_COLUMNS
    ]
    return masks.groupBy(F.col("gpid").alias("gp_id"), "instant").agg(*deltas)
