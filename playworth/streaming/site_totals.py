"""Daily totals per site, with redelivered rows deduplicated.

Rows that match on every column except ``loaded_at`` are one *record*. Duplicates can arrive at any
time, so every record must be retained. That history is as large as the gameplay data, so it is
stored as Parquet (``arrivals``, partitioned by day and batch) rather than as streaming state. Each
batch is deduplicated against earlier arrivals for the same days only, then added to the totals.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playworth.functions.literals import create_literal_df
from playworth.functions.money import sum_money_columns
from playworth.sources.running_totals import RunningTotals
from playworth.sources.schemas import GAMEPLAY
from playworth.sources.scratch import materialise
from playworth.sources.warehouse import read_day_partitions, overwrite_partitions
from playworth.streaming.job import Flow, StreamJob

_DAY_COLUMN = "aggregated_at"
_KEY_COLUMNS = (_DAY_COLUMN, "site_id")
_COUNT_COLUMNS = ("record_count", "repeat_rows", "late_records")

# Each task holds its records in memory, so cap the task size and use more tasks for larger batches.
_ROWS_PER_TASK = 400_000


def follow_site_totals(
    deliveries: DataFrame, folder: str, grace_days: int = 1
) -> StreamJob:
    """Build a job that maintains record, duplicate, late-record and money totals per day and site.

    A record is late if it was first loaded more than ``grace_days`` after the day of play.
    """
    spark = deliveries.sparkSession
    dated_df = deliveries.where(F.isnotnull(_DAY_COLUMN))
    template_df = _sum_deltas(
        _new_record_deltas(_deduplicate_batch(dated_df, grace_days, days=[]))
    )
    totals = RunningTotals(template_df, f"{folder}/totals", _KEY_COLUMNS, [_DAY_COLUMN])
    arrivals_path = f"{folder}/arrivals"

    def process_batch(batch: DataFrame, number: int) -> None:
        days = _count_rows_per_day(batch)
        records = _deduplicate_batch(batch, grace_days, days)
        batch_arrivals = records.withColumn("batch", F.lit(number).cast("bigint"))
        overwrite_partitions(batch_arrivals, arrivals_path, _DAY_COLUMN, "batch")
        arrivals = read_day_partitions(
            spark,
            arrivals_path,
            batch_arrivals.schema,
            _DAY_COLUMN,
            [day.text for day in days],
        )
        totals.add(_compute_batch_deltas(arrivals, number), number)

    return StreamJob(folder, [Flow("totals", dated_df, process_batch)], totals.read)


def _count_rows_per_day(df: DataFrame) -> list[Row]:
    """Collect each day's row count as ``size``, in date order. Safe to collect: one row per day."""
    daily_counts = df.groupBy(_DAY_COLUMN).agg(F.count("*").alias("size"))
    epoch_day = F.unix_date(_DAY_COLUMN)
    date_string = F.col(_DAY_COLUMN).cast("string")
    return sorted(
        daily_counts.select(
            epoch_day.alias("number"), date_string.alias("text"), "size"
        ).collect()
    )


def _deduplicate_batch(
    df: DataFrame, grace_days: int, days: Sequence[Row]
) -> DataFrame:
    """Deduplicate a batch, adding ``copies`` and ``late`` (true if all timestamped copies are late).

    Almost every row is unique, so map-side aggregation would hold each task's whole input in
    memory without shrinking the shuffle. Rows are therefore repartitioned before grouping.
    """
    is_late = F.datediff(F.col("loaded_at").cast("date"), _DAY_COLUMN) > grace_days
    hashed_df = df.select(
        *GAMEPLAY, F.xxhash64(*GAMEPLAY).alias("digest"), is_late.alias("late")
    )
    return (
        _repartition_by_day_range(hashed_df, days)
        .groupBy("task", *GAMEPLAY, "digest")
        .agg(F.count("*").alias("copies"), F.bool_and("late").alias("late"))
        .drop("task")
    )


def _repartition_by_day_range(df: DataFrame, days: Sequence[Row]) -> DataFrame:
    """Range-partition rows evenly in day order, adding the partition ID as ``task``.

    A row's digest determines its offset within its day. Duplicates therefore land in the same
    task, a large day is split across several, and each task writes to few day partitions.
    """
    spark = df.sparkSession
    *offsets, total_rows = accumulate((day.size for day in days), initial=0)
    rows_per_task = min(
        _ROWS_PER_TASK, total_rows // spark.sparkContext.defaultParallelism + 1
    )
    bounds = [
        (day.number, offset, day.size)
        for day, offset in zip(days, offsets, strict=True)
    ]
    day_ranges = create_literal_df(
        spark, bounds, number="int", start="bigint", size="bigint"
    )
    position = F.col("start") + F.pmod("digest", "size")
    return (
        df.join(F.broadcast(day_ranges), F.unix_date(_DAY_COLUMN) == F.col("number"))
        .select(*df.columns, (position / rows_per_task).cast("int").alias("task"))
        .repartitionById(total_rows // rows_per_task + 1, "task")
    )


def _compute_batch_deltas(arrivals: DataFrame, number: int) -> DataFrame:
    """Compute the deltas that batch ``number`` contributes to the totals."""
    is_earlier = F.col("batch") < number
    current_batch = arrivals.where(~is_earlier)
    if number == 0:
        return _sum_deltas(_new_record_deltas(current_batch))
    # Shuffle only the digests to find the few candidate duplicates. Candidates are then compared
    # on all columns, so hash collisions do not affect the result.
    earlier_digests = arrivals.where(is_earlier).select("digest")
    candidates = materialise(
        current_batch.select("digest").join(earlier_digests, "digest", "left_semi")
    )
    new_deltas = _new_record_deltas(
        current_batch.join(candidates, "digest", "left_anti")
    )
    candidate_deltas = _duplicate_record_deltas(
        arrivals.join(candidates, "digest", "left_semi"), is_earlier
    )
    return _sum_deltas(new_deltas.unionByName(candidate_deltas))


def _new_record_deltas(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(
        *GAMEPLAY,
        F.lit(1).alias("record_count"),
        (F.col("copies") - 1).alias("repeat_rows"),
        _indicator(F.col("late")).alias("late_records"),
    )


def _duplicate_record_deltas(arrivals: DataFrame, is_earlier: Column) -> DataFrame:
    """Compute deltas for candidate duplicates.

    A previously seen record adds no money, but an on-time copy retracts its late count.
    """
    is_new = ~F.bool_or(is_earlier)
    batch_copies = F.sum(F.when(is_earlier, 0).otherwise(F.col("copies")))
    was_late = F.bool_and(F.when(is_earlier, F.col("late")))
    records = arrivals.groupBy(*GAMEPLAY).agg(
        _indicator(is_new).alias("record_count"),
        (batch_copies - _indicator(is_new)).alias("repeat_rows"),
        (_indicator(F.bool_and("late")) - _indicator(was_late)).alias("late_records"),
    )
    is_counted = F.col("record_count") == 1
    return records.withColumns(
        {name: F.when(is_counted, F.col(name)) for name in ("bet", "ggr")}
    )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_KEY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        *sum_money_columns(deltas, "bet", "ggr"),
    )
