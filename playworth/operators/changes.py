"""Row-level change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key in either snapshot with its ``change_type``, using null-safe comparison.

    The types are ``inserted``, ``updated``, ``unchanged`` and ``deleted``. Deleted rows keep their
    old values; all other rows have the new values.
    """
    row_struct = F.struct(*new_df.columns)
    before, after = F.col("before"), F.col("after")

    def hash_keys(row: Column) -> Column:
        return F.hash(*[row[key].try_cast(new_df.schema[key].dataType) for key in keys])

    # Join on a hash first: sorting is slow if the leading key has low cardinality, such as a week.
    conditions = [hash_keys(before) == hash_keys(after)]
    conditions += [before[key].eqNullSafe(after[key]) for key in keys]
    joined = old_df.select(row_struct.alias("before")).join(
        new_df.select(row_struct.alias("after")), conditions, "full"
    )
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    diff_df = joined.select(
        F.coalesce(after, before).alias("row"), change_type.alias("change_type")
    )
    return diff_df.select("row.*", "change_type")
