"""Deduplicate versioned history tables to one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.functions.picks import latest_first_key


@dataclass(frozen=True)
class HistorySpec:
    """A history table's key, value and timestamp columns, and its join key in ``players``."""

    name: str
    key: str
    link: str
    brand: str
    values: tuple[str, ...]
    time: str

    def version(self) -> Column:
        """Return the row as a sortable struct whose minimum is the latest version."""
        return latest_first_key(self.time, (self.brand, *self.values))


CONSENT = HistorySpec(
    name="consent",
    key="player_id",
    link="id",
    brand="brand_id",
    values=("is_marketing_consent",),
    time="marketing_consent_updated_at",
)
GAME_LIMITS = HistorySpec(
    name="game_limits",
    key="gp_id",
    link="gpid",
    brand="brandid",
    values=("casino", "slot", "livedealer"),
    time="updatedat",
)
ACCOUNTS = HistorySpec(
    name="accounts",
    key="gp_id",
    link="gpid",
    brand="brand_id",
    values=("is_self_excluded", "is_promotion_enabled"),
    time="updated_at",
)
ACCOUNT_STATUS = HistorySpec(
    name="account_status",
    key="gp_id",
    link="gpid",
    brand="brand_id",
    values=("status",),
    time="updated_at",
)
WALLETS = HistorySpec(
    name="wallets",
    key="account_id",
    link="accountid",
    brand="brand_id",
    values=("is_active",),
    time="updated_at",
)
HISTORIES = (CONSENT, GAME_LIMITS, ACCOUNTS, ACCOUNT_STATUS, WALLETS)
LINK_COLUMNS = ("id", "gpid", "accountid")


def get_latest_per_key(
    versions: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, with columns ``keys``, ``value_cols`` and ``time_col``.

    Null timestamps rank last, and ties are broken by ``value_cols`` ascending with nulls last, so
    the result does not depend on row order. Nulls are never filled from older versions.
    """
    return (
        versions.groupBy(*keys)
        .agg(F.min(latest_first_key(time_col, value_cols)).alias("_newest"))
        .select(*keys, *[f"_newest.{name}" for name in (*value_cols, time_col)])
    )


def get_current_versions(versions: DataFrame, history: HistorySpec) -> DataFrame:
    """Return the latest record for each non-null key of a history table, regardless of brand."""
    valid_versions = versions.where(F.isnotnull(history.key))
    return get_latest_per_key(
        valid_versions, [history.key], history.time, [history.brand, *history.values]
    )


def get_first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the full row with the lowest ``order_col`` per key. Ordering values must be unique."""
    value_cols = [name for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct(*value_cols), order_col).alias("_first"))
        .select(key, "_first.*")
    )
