"""Streaming jobs over raw gameplay: weekly theoretical win, shared nicknames, limit violations."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playworth.config import DEFAULT_RTP
from playworth.functions.nulls import all_not_null
from playworth.operators.compliance import get_active_limits, find_limit_violations
from playworth.operators.play import (
    collect_distinct_dates,
    has_stake,
    played_since,
    aggregate_user_weeks,
    with_theo,
)
from playworth.sources.keyed_table import KeyedTable
from playworth.sources.scratch import materialise
from playworth.sources.warehouse import read_day_partitions, read_output_or_empty
from playworth.streaming.job import Flow, StreamJob

_ALERT_SCHEMA = (
    "gp_id bigint, brand_id string, play_date date, limit_time timestamp_ntz"
)


def build_weekly_theo_job(
    gameplay: DataFrame,
    game_rtp: DataFrame,
    folder: str,
    default_rtp: Decimal = DEFAULT_RTP,
) -> StreamJob:
    """Build a job that maintains weekly aggregates per user, using static RTP rates.

    A week cancelled out by reversals is deleted from the table but stays in the streaming state,
    so later rows can restore it.
    """
    user_weeks = aggregate_user_weeks(with_theo(gameplay, game_rtp, default_rtp))
    keys = ["game_week", "ggpass_id"]
    table = KeyedTable(
        gameplay.sparkSession, f"{folder}/weeks", user_weeks.schema, keys, ["game_week"]
    )
    flow = Flow(
        "weeks", user_weeks, lambda batch, _: table.upsert(batch, deleted=~has_stake())
    )
    return StreamJob(folder, [flow], table.read)


def build_shared_nicknames_job(
    gameplay: DataFrame, since: date, folder: str
) -> StreamJob:
    """Build a job that tracks nicknames used by multiple players and when they were first shared.

    The state holds one row per nickname and player rather than a set of players per nickname, so
    a nickname shared by millions does not skew it.
    """
    spark = gameplay.sparkSession
    first_uses = (
        gameplay.where(played_since(since) & all_not_null("nickname", "gp_id"))
        .groupBy("nickname", "gp_id")
        .agg(F.min("aggregated_at").alias("first_day"))
    )
    keys = ["nickname", "gp_id"]
    holders_table = KeyedTable(
        spark, f"{folder}/holders", first_uses.schema, keys, ["nickname"]
    )
    shared_table = KeyedTable(
        spark,
        f"{folder}/shared",
        _find_shared_nicknames(holders_table.read()).schema,
        ["nickname"],
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        changed_nicknames = holders_table.upsert(batch).select("nickname")
        shared_table.upsert(
            _find_shared_nicknames(holders_table.matching(changed_nicknames))
        )

    return StreamJob(
        folder, [Flow("holders", first_uses, process_batch)], shared_table.read
    )


def build_restricted_play_job(
    gameplay: DataFrame, game_limits: DataFrame, folder: str
) -> StreamJob:
    """Build a job that appends an alert per player, brand and day with stakes that violate a limit.

    Limits come from a static table, and the job's only state is the alerts already written,
    partitioned by day. Each batch is anti-joined against the partitions for its days, so replayed
    or redelivered rows do not create duplicate alerts.
    """
    spark = gameplay.sparkSession
    path = f"{folder}/alerts"
    limits = materialise(get_active_limits(game_limits))
    schema = StructType.fromDDL(_ALERT_SCHEMA)

    def read_alerts() -> DataFrame:
        return read_output_or_empty(spark, path, schema)

    def process_batch(batch: DataFrame, _: int) -> None:
        violations = materialise(find_limit_violations(batch, limits))
        existing_alerts = read_day_partitions(
            spark,
            path,
            schema,
            "play_date",
            collect_distinct_dates(violations, "play_date"),
        )
        new_alerts = violations.join(
            existing_alerts, ["gp_id", "brand_id", "play_date"], "left_anti"
        )
        new_alerts.hint("rebalance", "play_date").write.parquet(
            path, "append", partitionBy="play_date"
        )

    return StreamJob(folder, [Flow("alerts", gameplay, process_batch)], read_alerts)


def _find_shared_nicknames(holders: DataFrame) -> DataFrame:
    """Return nicknames with multiple players, and the dates they were first used and shared."""
    # Pre-aggregate by day so each window partition has at most one row per date.
    running_count = F.sum("count").over(
        Window.partitionBy("nickname").orderBy("first_day")
    )
    return (
        holders.groupBy("nickname", "first_day")
        .count()
        .withColumn("holders", running_count)
        .groupBy("nickname")
        .agg(
            F.max("holders").alias("player_count"),
            F.min("first_day").alias("first_used"),
            F.min(F.when(F.col("holders") > 1, F.col("first_day"))).alias(
                "shared_since"
            ),
        )
        .where(F.col("player_count") > 1)
    )
