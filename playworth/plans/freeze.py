"""Take point-in-time snapshots of the source tables so that a campaign can be reproduced later."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.functions.dates import timestamp_ntz_literal
from playworth.operators.joins import union_by_name
from playworth.operators.versions import HISTORIES
from playworth.operators.weekly_kpi import EXTRACT_TABLES
from playworth.session import run_concurrently
from playworth.sources import files
from playworth.sources.schemas import INGESTED_GAMEPLAY, TABLES, require_schema
from playworth.sources.warehouse import (
    Warehouse,
    require_inputs_not_overwritten,
    read_raw_table,
)

_SCHEMAS = {name: TABLES[name] for name in EXTRACT_TABLES} | {
    "gameplay": INGESTED_GAMEPLAY
}
_CUTOFF_COLUMNS = {history.name: history.time for history in HISTORIES} | {
    "game_rtp": "updated_at",
    "gameplay": "loaded_at",
}


def freeze_sources(warehouse: Warehouse, cutoff: datetime, folder: str) -> DataFrame:
    """Snapshot the eight source tables as of ``cutoff`` (exclusive) into a new warehouse folder.

    Rows with a null timestamp are kept, as are all columns and their stored types. Returns the
    ``manifest`` stored alongside the tables, which has row, null and distinct counts per column.
    Tables are written to a hidden staging folder and published only once all writes succeed, with
    the manifest last. Raises ``FileExistsError`` if the folder already contains data.
    """
    spark = warehouse.spark
    locations = {name: warehouse.location(name) for name in _SCHEMAS}
    require_inputs_not_overwritten(spark, locations.values(), [folder])
    if files.has_data(spark, folder):
        raise FileExistsError(f"{folder} is not empty, and a snapshot replaces nothing")
    tables = {
        name: read_raw_table(spark, location) for name, location in locations.items()
    }
    for name, rows in tables.items():
        require_schema(rows, _SCHEMAS[name], locations[name])

    with files.temporary_folder(spark, folder, "_unfinished") as staging:
        jobs = [
            partial(_snapshot_table, name, rows, cutoff, staging)
            for name, rows in tables.items()
        ]
        union_by_name(run_concurrently(spark, *jobs)).repartition(1).write.parquet(
            f"{staging}/manifest"
        )
        for name in (*(f"{name}.parquet" for name in tables), "manifest"):
            files.rename(spark, f"{staging}/{name}", f"{folder}/{name}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a snapshot's manifest, which exists only if the snapshot is complete."""
    return spark.read.parquet(f"{folder}/manifest")


def _snapshot_table(
    name: str, rows: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Write one table's snapshot, then profile the columns declared in its schema."""
    if time_col := _CUTOFF_COLUMNS.get(name):
        rows = rows.where(
            F.isnull(time_col) | (F.col(time_col) < timestamp_ntz_literal(cutoff))
        )
    path = f"{folder}/{name}.parquet"
    rows.write.parquet(path)
    snapshot = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return union_by_name(
        _profile_column(snapshot, name, column) for column in _SCHEMAS[name]
    )


def _profile_column(rows: DataFrame, table: str, column: str) -> DataFrame:
    """Compute the row, null and distinct counts of one column.

    Scanning each column separately avoids expanding every row once per distinct aggregate.
    """
    frequency, zero = F.col("count"), F.lit(0)
    return (
        rows.groupBy(column)
        .count()
        .agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.sum(frequency), zero).alias("row_count"),
            F.coalesce(F.sum(F.when(F.isnull(column), frequency)), zero).alias(
                "null_count"
            ),
            F.count(column).alias("distinct_count"),
        )
    )
