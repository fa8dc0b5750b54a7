"""Join helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playworth.functions.frames import cumulative_frame

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(dimension: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a table with a flat schema is small enough to broadcast by scanning it."""
    string_lengths = [
        F.octet_length(name) for name, dtype in dimension.dtypes if dtype == "string"
    ]
    row_count, *string_bytes = dimension.agg(
        F.count("*"), *map(F.sum, string_lengths)
    ).first()
    fixed_bytes = row_count * len(dimension.columns) * _BYTES_PER_FIELD
    return fixed_bytes + sum(filter(None, string_bytes)) <= max_bytes


def broadcast_if_small(
    dimension: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a flat table if its measured size is within ``max_bytes``.

    Spark estimates an aggregate's size from its input. By the time runtime statistics are
    available, it has already shuffled the other side of the join, which for raw gameplay is the
    most expensive step of a job.
    """
    return F.broadcast(dimension) if fits_broadcast(dimension, max_bytes) else dimension


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``dimension`` table that has at most one row per join key.

    Spark broadcasts the dimension only if it is small enough; otherwise both sides are shuffled
    and adaptive query execution splits skewed partitions. That requires both sides to come
    directly from a shuffle, which is not the case for a dimension just aggregated by the same
    keys. Adding the hash of the keys to the join condition forces a new shuffle on each side.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    schema = df.schema
    dimension = dimension.select(
        *[
            F.col(key).cast(schema[key].dataType).alias(name)
            for key, name in key_aliases.items()
        ],
        *[name for name in dimension.columns if name not in key_aliases],
    )
    conditions = [F.hash(*keys) == F.hash(*key_aliases.values())]
    for key, name in key_aliases.items():
        conditions.append(
            F.equal_null(key, name) if null_safe else F.col(key) == F.col(name)
        )
    return df.join(dimension, conditions, how).drop(*key_aliases.values())


def join_as_of_day(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """As-of join each row to its key's latest change on or before ``date_col``, or nulls if none.

    Both sides must already be aggregated to daily grain, and ``changes`` to one row per key and
    day. A key's timeline is then bounded by the number of days regardless of play volume, and is
    merged with a single sort instead of a range join between rows and versions.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, date_col)]
    timeline = union_by_name(
        [changes.select(*keys, date_col, F.struct(*value_cols).alias("_change")), df]
    )
    is_left_row = F.isnull("_change")
    cumulative_window = cumulative_frame(
        Window.partitionBy(*keys).orderBy(date_col, is_left_row)
    )
    return (
        timeline.withColumn(
            "_in_force", F.last("_change", ignorenulls=True).over(cumulative_window)
        )
        .where(is_left_row)
        .select(*df.columns, "_in_force.*")
    )
