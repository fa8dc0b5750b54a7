"""Streaming jobs over account histories, so opt-outs and self-exclusions apply immediately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playworth.config import ContactRules
from playworth.operators.changes import diff_rows
from playworth.operators.consent import CONSENT_KEY, get_consent_state
from playworth.operators.eligibility import (
    Tables,
    join_latest_records,
    get_latest_records,
    get_record_key,
)
from playworth.operators.joins import union_by_name
from playworth.operators.versions import LINK_COLUMNS
from playworth.sources.keyed_table import KeyedTable
from playworth.sources.scratch import materialise
from playworth.streaming.job import Flow, StreamJob

_ELIGIBILITY_SCHEMA = "gp_id bigint, is_eligible boolean"
_RECORD_KEY = ("link", "key")


def build_consent_job(consent: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains the latest consent state per player, product and channel.

    Versions are ordered by event time, so a late-arriving opt-in never overrides a later opt-out.
    """
    consent_state = get_consent_state(consent)
    table = KeyedTable(
        consent.sparkSession, f"{folder}/consent", consent_state.schema, CONSENT_KEY
    )
    flow = Flow("consent", consent_state, lambda batch, _: table.upsert(batch))
    return StreamJob(folder, [flow], table.read)


def build_eligibility_job(
    players: DataFrame,
    histories: Tables,
    folder: str,
    rules: ContactRules = ContactRules(),
) -> StreamJob:
    """Build a job that maintains ``is_eligible`` for a static player table from the five histories.

    The streaming state holds the latest record per key. On startup, the job syncs players whose
    registrations were inserted, updated or deleted. After each batch it re-evaluates only the
    players affected by a changed record, using an index lookup to avoid a full scan.
    """
    updates = get_latest_records(histories, rules)
    eligibility_store = _EligibilityStore(players, updates.schema, folder, rules)
    flow = Flow("records", updates, eligibility_store.update)
    return StreamJob(folder, [flow], eligibility_store.read, eligibility_store.register)


class _EligibilityStore:
    """Stores eligibility results, their source records, and a registration index by record key."""

    def __init__(
        self,
        players: DataFrame,
        record_schema: StructType,
        folder: str,
        rules: ContactRules,
    ) -> None:
        spark = players.sparkSession
        eligibility_schema = StructType.fromDDL(_ELIGIBILITY_SCHEMA)
        self._registrations = players.where(F.isnotnull("gpid"))
        self._rules = rules
        index_schema = _explode_record_keys(self._registrations).schema
        self._index = KeyedTable(
            spark, f"{folder}/index", index_schema, index_schema.names, _RECORD_KEY
        )
        self._records = KeyedTable(
            spark,
            f"{folder}/records",
            record_schema,
            get_record_key(rules),
            _RECORD_KEY,
        )
        self._verdicts = KeyedTable(
            spark, f"{folder}/players", eligibility_schema, ["gp_id"]
        )

    def read(self) -> DataFrame:
        return self._verdicts.read()

    def register(self) -> None:
        index_entries = _explode_record_keys(self._registrations.distinct())
        change_type = F.col("change_type")
        changes = diff_rows(self._index.read(), index_entries, index_entries.columns)
        changes = materialise(changes.where(change_type != "unchanged"))
        if changes.isEmpty():
            return
        changed_players = changes.select("gpid").distinct()
        evaluated = self._assess_some(
            self._registrations.join(changed_players, "gpid", "left_semi")
        )
        eligibility = changed_players.toDF("gp_id").join(evaluated, "gp_id", "left")
        self._verdicts.upsert(eligibility, deleted=F.isnull("is_eligible"))
        # Update the index last, so a restart after an interruption detects the same changes again.
        self._index.upsert(changes, deleted=change_type == "deleted")

    def update(self, changed_records: DataFrame, batch_id: int) -> None:
        upserted = self._records.upsert(changed_records)
        if batch_id == 0:
            self._verdicts.replace(self._assess(self._registrations, upserted))
            return
        affected_entries = self._index.matching(upserted.select(*_RECORD_KEY))
        player_keys = materialise(
            affected_entries.select(F.lit("gpid"), "gpid").toDF(*_RECORD_KEY)
        )
        self._verdicts.upsert(
            self._assess_some(self._index.matching(player_keys).drop(*_RECORD_KEY))
        )

    def _assess_some(self, registrations: DataFrame) -> DataFrame:
        pending = materialise(registrations)
        return self._assess(
            pending,
            self._records.matching(_explode_record_keys(pending).select(*_RECORD_KEY)),
        )

    def _assess(self, registrations: DataFrame, records: DataFrame) -> DataFrame:
        return (
            join_latest_records(registrations, records, self._rules)
            .groupBy(F.col("gpid").alias("gp_id"))
            .agg(F.bool_or("is_eligible").alias("is_eligible"))
        )


def _explode_record_keys(registrations: DataFrame) -> DataFrame:
    """Return one row per registration and non-null join key, with ``link`` and ``key`` columns."""
    return union_by_name(
        registrations.select(
            F.lit(link_column).alias("link"), F.col(link_column).alias("key"), "*"
        )
        for link_column in LINK_COLUMNS
    ).where(F.isnotnull("key"))
