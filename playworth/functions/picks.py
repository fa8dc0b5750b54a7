"""Aggregate expressions that select one row or value per group, independent of row order.

Unlike a ranking window, an aggregate is partially computed before the shuffle, so a hot key sends
only one row per task. It can also be kept as streaming state.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_first_key(time_col: str, value_cols: Sequence[str]) -> Column:
    """Build a struct sort key that orders newest first, so ``min`` selects the latest version.

    Null timestamps sort last. Ties are broken by ``value_cols``, ascending in the order given:
    strings by code point, false before true, nulls last. The struct includes all these columns.
    """
    fields = [
        f"`{time_col}` IS NULL AS untimed",
        f"TIMESTAMP_NTZ '1970-01-01' - CAST(`{time_col}` AS TIMESTAMP_NTZ) AS age",
        *(f"`{name}` IS NULL AS `no_{name}`, `{name}`" for name in value_cols),
        f"`{time_col}`",
    ]
    return F.expr(f"struct({', '.join(fields)})")


def first_non_null(column: str, order_col: str) -> Column:
    """Return the first non-null value by ``order_col``, breaking ties by the smallest value."""
    return F.min(F.when(F.isnotnull(column), F.struct(order_col, column)))[column]
