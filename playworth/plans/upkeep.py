"""Incrementally refresh stored tables by writing only the changed rows.

An interrupted run leaves the previous state readable, and reruns with the same input are idempotent.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.config import ContactRules, PlayScope
from playworth.operators import weekly_kpi
from playworth.operators.changes import diff_rows
from playworth.operators.eligibility import (
    Tables,
    eligible_players,
    filter_relevant_versions,
)
from playworth.operators.joins import join_dimension, union_by_name
from playworth.operators.play import get_latest_rtp
from playworth.operators.versions import HistorySpec, get_current_versions
from playworth.session import run_concurrently
from playworth.sources import files
from playworth.sources.keyed_table import KeyedTable
from playworth.sources.running_totals import RunningTotals
from playworth.sources.scratch import materialise, get_checkpoint_dir

_USER_WEEK_KEY = ("game_week", "ggpass_id")


class RefreshConflictError(ValueError):
    """Raised when a refresh conflicts with an unfinished delivery or the table's stored scope."""


def refresh_weekly_table(
    tables: Tables,
    delivery: str,
    scope: PlayScope,
    folder: str,
    rules: ContactRules = ContactRules(),
) -> tuple[KeyedTable, DataFrame]:
    """Merge a gameplay delivery into the weekly extract; return the table and each row's ``change_type``.

    ``tables`` holds the full account and RTP tables, but only the new ``gameplay`` batch, uniquely
    identified by ``delivery``. Earlier gameplay is never reread: the aggregates the extract needs
    are stored under ``_state``. Rows are recomputed for the user-weeks in the delivery, and for all
    user-weeks of a player whose eligibility, profile or nicknames changed or of a game whose RTP
    changed. Replaying a completed delivery applies only those player and RTP changes.
    """
    spark = tables["gameplay"].sparkSession
    state_folder = f"{folder}/_state"
    # Resolve the checkpoint directory up front so that concurrent steps do not each pick their own.
    get_checkpoint_dir(spark)
    with _track_delivery(
        spark, f"{state_folder}/deliveries", delivery, scope
    ) as delivery_number:
        (history, weeks, delivered_weeks), eligible, rtp_diff = run_concurrently(
            spark,
            lambda: _merge_into_state(
                tables["gameplay"], delivery_number, scope, state_folder
            ),
            lambda: materialise(eligible_players(tables, rules)),
            lambda: _TableDiff(
                get_latest_rtp(tables["game_rtp"]),
                f"{state_folder}/rates",
                ["game_code"],
            ),
        )
        eligible_nicknames = materialise(
            weekly_kpi.get_eligible_nicknames(history, eligible, scope)
        )
        player_diff = _TableDiff(
            eligible_nicknames, f"{state_folder}/reachable", ["played_as", "gp_id"]
        )

        # The first delivery is a full load, so only later ones filter to the affected user-weeks.
        affected_keys = None
        if delivery_number != 0:
            changed_games = rtp_diff.changed.select(
                F.col("game_code").alias("game_type")
            )
            changed_keys = (player_diff.changed.select("gp_id"), changed_games)
            stale_weeks = [
                weeks.join(keys, keys.columns, "left_semi") for keys in changed_keys
            ]
            affected_keys = materialise(
                union_by_name([delivered_weeks, *stale_weeks])
                .select(*_USER_WEEK_KEY)
                .distinct()
            )
            weeks = join_dimension(
                weeks, affected_keys, _USER_WEEK_KEY, "left_semi", null_safe=True
            )
        rows = weekly_kpi.build_attributed_weeks(
            weeks, tables["game_rtp"], eligible_nicknames, scope
        )
        extract_diff = _TableDiff(
            rows, folder, weekly_kpi.WEEKLY_KEY, ["game_week"], within=affected_keys
        )
        # Write the player and RTP changes last, so a retry after a failure finds the same stale weeks.
        extract_diff.store()
        run_concurrently(spark, player_diff.store, rtp_diff.store)

    if affected_keys is None:
        return extract_diff.table, extract_diff.compared
    unaffected = join_dimension(
        extract_diff.table.read(),
        affected_keys,
        _USER_WEEK_KEY,
        "left_anti",
        null_safe=True,
    )
    unchanged = unaffected.withColumn("change_type", F.lit("unchanged"))
    return extract_diff.table, union_by_name([extract_diff.compared, unchanged])


def upsert_latest_versions(
    batch: DataFrame,
    history: HistorySpec,
    folder: str,
    rules: ContactRules = ContactRules(),
) -> KeyedTable:
    """Upsert a batch of history records into a table holding the latest version of each key.

    A version is written only if it supersedes the stored one, so batches may arrive out of order or
    be replayed. Consent records are filtered to the channel and product in ``rules``.
    """
    key = history.key
    incoming = materialise(
        get_current_versions(filter_relevant_versions(batch, history, rules), history)
    )
    table = KeyedTable(batch.sparkSession, folder, incoming.schema, [key])
    stored = table.matching(incoming.select(key)).select(
        key, history.version().alias("stored")
    )
    is_newer = F.isnull("stored") | (history.version() < F.col("stored"))
    table.upsert(incoming.join(stored, key, "left").where(is_newer).drop("stored"))
    return table


class _TableDiff:
    """A diff of new rows against a stored table, or against its rows that match ``within``."""

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        within: DataFrame | None = None,
    ) -> None:
        self.table = KeyedTable(rows.sparkSession, folder, rows.schema, keys, bucket_by)
        stored = self.table.read() if within is None else self.table.matching(within)
        self.compared = materialise(diff_rows(stored, rows, keys))
        self.changed = self.compared.where(F.col("change_type") != "unchanged")

    def store(self) -> None:
        self.table.upsert(self.changed, deleted=F.col("change_type") == "deleted")


def _merge_into_state(
    gameplay: DataFrame, number: int | None, scope: PlayScope, state_folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge gameplay into the running totals; return the history, all weeks and the updated weeks."""
    new_history = weekly_kpi.preaggregate_history(gameplay, scope)
    new_weeks = weekly_kpi.preaggregate_weeks(gameplay, scope)
    history = RunningTotals(
        new_history,
        f"{state_folder}/history",
        weekly_kpi.HISTORY_KEY,
        ["gp_id"],
        {"aggregated_at": F.max},
    )
    weeks = RunningTotals(
        new_weeks,
        f"{state_folder}/weeks",
        weekly_kpi.GAME_WEEK_KEY,
        ["game_week"],
        {"weekdays": F.bit_or},
    )
    if number is None:
        return history.read(), weeks.read(), new_weeks.limit(0)
    _, updated_weeks = run_concurrently(
        gameplay.sparkSession,
        lambda: history.add(new_history, number, one_per_key=True),
        lambda: weeks.add(new_weeks, number, one_per_key=True),
    )
    return history.read(), weeks.read(), updated_weeks


@contextmanager
def _track_delivery(
    spark: SparkSession, folder: str, name: str, scope: PlayScope
) -> Iterator[int | None]:
    """Track a delivery with marker files; yield its sequence number, or None if already completed."""
    files.require_valid_file_name(name)
    started, completed = (
        files.list_child_names(spark, f"{folder}/{status}")
        for status in ("begun", "done")
    )
    if interrupted := set(started) - set(completed) - {name}:
        raise RefreshConflictError(
            f"the delivery {interrupted.pop()} was stopped and must be finished first"
        )
    if not started:
        files.write_json(spark, f"{folder}/scope.json", str(scope))
    if (stored_scope := files.read_json(spark, f"{folder}/scope.json")) != str(scope):
        raise RefreshConflictError(
            f"the table holds play in {stored_scope}; another scope needs a new one"
        )
    files.write_bytes(spark, f"{folder}/begun/{name}", b"")
    yield None if name in completed else len(completed)
    files.write_bytes(spark, f"{folder}/done/{name}", b"")
