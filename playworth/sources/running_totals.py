"""Persistent running totals that apply each batch exactly once, tracked by batch ID."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.sources.keyed_table import KeyedTable
from playworth.sources.scratch import materialise

_LAST_BATCH_COLUMN = "last_batch"


class RunningTotals:
    """Per-key totals stored in a :class:`KeyedTable` with the columns of ``template_df``.

    Columns are summed unless ``merge_funcs`` specifies another aggregate function. Each row records
    the last batch ID applied to it, so replaying a batch after a restart is idempotent.
    """

    def __init__(
        self,
        template_df: DataFrame,
        folder: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        merge_funcs: Mapping[str, Callable[[Column], Column]] | None = None,
    ) -> None:
        schema = template_df.withColumn(
            _LAST_BATCH_COLUMN, F.lit(0).cast("bigint")
        ).schema
        self._table = KeyedTable(
            template_df.sparkSession, folder, schema, keys, bucket_by
        )
        self._values = [field for field in template_df.schema if field.name not in keys]
        self._merges = merge_funcs or {}

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().drop(_LAST_BATCH_COLUMN)

    def add(
        self, increments_df: DataFrame, batch_id: int, one_per_key: bool = False
    ) -> DataFrame:
        """Apply a batch of increments and return the affected totals. Batch IDs must not decrease.

        A small batch upserts only the affected keys. A large batch is merged with all stored totals
        in one pass and overwrites the table, avoiding a join both here and on later reads. If
        ``one_per_key`` is set, the first batch is written directly, without aggregation.
        """
        table = self._table
        if one_per_key and table.is_new():
            initial_df = increments_df.withColumn(_LAST_BATCH_COLUMN, F.lit(batch_id))
            typed_columns = [
                F.col(field.name).cast(field.dataType) for field in table.schema
            ]
            return table.replace(initial_df.select(*typed_columns)).drop(
                _LAST_BATCH_COLUMN
            )
        increments_df = materialise(increments_df)
        if table.is_new() or table.is_worth_replacing(increments_df):
            stored_df, write = table.read(), table.replace
        else:
            stored_df = table.matching(increments_df.select(*table.keys))
            write = table.upsert
        combined_df = stored_df.unionByName(increments_df, allowMissingColumns=True)
        written_df = write(self._totals(combined_df, batch_id))
        return written_df.where(F.col(_LAST_BATCH_COLUMN) == batch_id).drop(
            _LAST_BATCH_COLUMN
        )

    def _totals(self, combined_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge stored totals (non-null ``last_batch``) with increments (null ``last_batch``)."""
        is_stored = F.isnotnull(_LAST_BATCH_COLUMN)
        is_replay = F.max(_LAST_BATCH_COLUMN) >= batch_id

        def merge_column(name: str) -> Column:
            merge_func = self._merges.get(name, F.sum)
            value = F.col(name)
            return F.when(is_replay, merge_func(F.when(is_stored, value))).otherwise(
                merge_func(value)
            )

        last_batch_id = F.when(
            F.bool_and(is_stored), F.max(_LAST_BATCH_COLUMN)
        ).otherwise(batch_id)
        return combined_df.groupBy(*self._table.keys).agg(
            *[
                merge_column(field.name).cast(field.dataType).alias(field.name)
                for field in self._values
            ],
            last_batch_id.alias(_LAST_BATCH_COLUMN),
        )
