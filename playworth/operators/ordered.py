"""Ranks, running sums and lag/lead over groups of any size.

A window function sends each group to one task, which fails for a global ranking or a skewed key.
Here the rows are range-partitioned by group and sort order into slices of similar size, so that a
large group spans many slices. Windows run within each slice, and cross-slice state is broadcast in
a boundary table with at most two rows per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playworth.functions.frames import (
    unbounded_frame,
    preceding_frame,
    cumulative_frame,
)
from playworth.operators.joins import join_dimension
from playworth.sources.scratch import materialise

_SLICE_COL = "_slice"
_GLOBAL_GROUP_COL = "_whole"


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned into slices by ascending ``order`` columns.

    The ``order`` columns must uniquely identify a row within its group. When ``placed`` is true,
    each slice is in its own partition and further windows need no shuffle.
    """

    sliced: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    placed: bool = False

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[str], group: Sequence[str] = ()) -> Self:
        """Range-partition ``df``. Without ``group``, all rows form a single group."""
        sliced = df.repartitionByRange(*group, *order).withColumn(
            _SLICE_COL, F.spark_partition_id()
        )
        if not group:
            sliced = sliced.withColumn(_GLOBAL_GROUP_COL, F.lit(0))
            group = [_GLOBAL_GROUP_COL]
        # Range bounds are resampled on every evaluation, so materialise to keep slice ids stable.
        return cls(materialise(sliced), tuple(group), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with any added columns, excluding the internal partitioning columns."""
        return self.sliced.drop(_SLICE_COL, _GLOBAL_GROUP_COL)

    def where(self, condition: Column) -> Self:
        """Filter rows without repartitioning."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_sums(self, **amounts: Column) -> Self:
        """Add an inclusive running sum of each non-null amount, named after its keyword.

        The group total is added as ``<keyword>_total``. Summing a literal 1 gives a rank.
        """
        cross_slice_window = Window.partitionBy(*self.group).orderBy(_SLICE_COL)

        def sum_amounts_over(window: WindowSpec) -> Column:
            return F.struct(*[F.sum(name).over(window).alias(name) for name in amounts])

        boundary_sums = (
            self.sliced.groupBy(_SLICE_COL, *self.group)
            .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
            .select(
                _SLICE_COL,
                *self.group,
                sum_amounts_over(preceding_frame(cross_slice_window)).alias("_before"),
                sum_amounts_over(unbounded_frame(cross_slice_window)).alias("_total"),
                F.count("*").over(unbounded_frame(cross_slice_window)).alias("_slices"),
            )
            # Only the first and last group of a slice can span multiple slices.
            .where(F.col("_slices") > 1)
        )
        slice_window = Window.partitionBy(_SLICE_COL, *self.group).orderBy(*self.order)
        cumulative_window = cumulative_frame(slice_window)
        unbounded_window = unbounded_frame(slice_window)
        sums = {}
        for name, amount in amounts.items():
            sums[name] = F.coalesce(f"_before.{name}", F.lit(0)) + F.sum(amount).over(
                cumulative_window
            )
            sums[f"{name}_total"] = F.coalesce(
                f"_total.{name}", F.sum(amount).over(unbounded_window)
            )
        joined = join_dimension(
            self._placed(),
            F.broadcast(boundary_sums),
            [_SLICE_COL, *self.group],
            null_safe=True,
        )
        result = joined.withColumns(sums).drop("_before", "_total", "_slices")
        return replace(self, sliced=result, placed=True)

    def with_previous(self, column: str, output_col: str) -> Self:
        """Add the previous row's ``column`` value (lag), or null for a group's first row."""
        return self._with_neighbour(column, output_col, offset=-1)

    def with_next(self, column: str, output_col: str) -> Self:
        """Add the next row's ``column`` value (lead), or null for a group's last row."""
        return self._with_neighbour(column, output_col, offset=1)

    def _with_neighbour(self, column: str, output_col: str, offset: int) -> Self:
        group_key = F.struct(*self.group)
        row = F.struct(
            group_key.alias("group"),
            F.struct(*self.order),
            F.col(column).alias("value"),
        )
        boundary_row = F.min(row) if offset > 0 else F.max(row)
        boundaries = (
            self.sliced.groupBy(_SLICE_COL)
            .agg(boundary_row.alias("_edge"))
            .select(
                _SLICE_COL,
                F.lead("_edge", offset).over(Window.orderBy(_SLICE_COL)).alias("_edge"),
            )
        )
        slice_window = Window.partitionBy(_SLICE_COL).orderBy(*self.group, *self.order)
        joined = (
            self._placed()
            .withColumn("_neighbour", F.lead(row, offset).over(slice_window))
            .join(F.broadcast(boundaries), _SLICE_COL, "left")
            .withColumn("_neighbour", F.coalesce("_neighbour", "_edge"))
        )
        value = F.when(
            F.col("_neighbour.group") == group_key, F.col("_neighbour.value")
        )
        result = joined.withColumn(output_col, value).drop("_neighbour", "_edge")
        return replace(self, sliced=result, placed=True)

    def _placed(self) -> DataFrame:
        """Return the rows with one slice per partition.

        A window's own hash partitioning would put several slices in the same partition.
        """
        if self.placed:
            return self.sliced
        return self.sliced.repartitionById(
            self.sliced.rdd.getNumPartitions() or 1, _SLICE_COL
        )


def compute_exact_medians(
    df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values.

    For an even count, this is the mean of the two middle values. Spark's built-in ``median`` is
    avoided because it holds all of a group's values in the memory of one task.
    """
    counts = (
        df.where(F.isnotnull(value_col))
        .groupBy(*group, value_col)
        .agg(F.count("*").alias("copies"))
    )
    ranked = (
        RangePartitionedRows.of(counts, [value_col], group)
        .with_running_sums(rank=F.col("copies"))
        .rows
    )
    rank, total = F.col("rank"), F.col("rank_total")
    middle_rows = ranked.where(
        (2 * rank >= total) & (2 * (rank - F.col("copies")) <= total)
    )
    return middle_rows.groupBy(*group).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )
