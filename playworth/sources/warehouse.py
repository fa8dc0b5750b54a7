"""Batch and streaming access to the warehouse tables."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playworth.functions.literals import create_empty_df
from playworth.session import run_concurrently
from playworth.sources import files
from playworth.sources.schemas import (
    TABLES,
    Schema,
    SchemaError,
    conform_to_schema,
    to_ddl,
    with_stored_precision,
)

CATALOG_PREFIX = "table:"

# Maximum input size per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30


def get_table_paths(spark: SparkSession, location: str) -> list[str]:
    """Return a table's storage path in a list, empty for a view or a missing catalog table."""
    if not location.startswith(CATALOG_PREFIX):
        return [location]
    table_name = location.removeprefix(CATALOG_PREFIX)
    if not spark.catalog.tableExists(table_name):
        return []
    metadata_rows = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    ).collect()
    return [row.data_type for row in metadata_rows if row.col_name == "Location"][-1:]


def require_inputs_not_overwritten(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise ``FileExistsError`` if writing an output path or table could overwrite an input."""
    output_paths = [
        path for location in outputs for path in get_table_paths(spark, location)
    ]
    for location in inputs:
        for path_pair in product(get_table_paths(spark, location), output_paths):
            files.require_disjoint_paths(spark, *path_pair)


def read_raw_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet path or catalog table (``table:<name>``) without schema enforcement."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(location)


def read_table(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read a table with :func:`read_raw_table` and enforce the declared schema."""
    return _enforce_schema(read_raw_table(spark, location), schema, location)


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite a Parquet path or catalog table (``table:<name>``) and read the result back."""
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite")
    if location.startswith(CATALOG_PREFIX):
        table_name = location.removeprefix(CATALOG_PREFIX)
        writer.saveAsTable(table_name)
        return spark.table(table_name)
    files.require_safe_to_overwrite(spark, location)
    writer.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def read_output_or_empty(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a job's Parquet output, or return an empty DataFrame before its first write."""
    if not files.has_data(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def read_day_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_column: str,
    days: Sequence[str],
) -> DataFrame:
    """Like :func:`read_output_or_empty`, but list and read files only in the given day partitions."""
    existing_partitions = set(files.list_child_names(spark, folder))
    paths = [
        f"{folder}/{name}"
        for day in days
        if (name := f"{partition_column}={day}") in existing_partitions
    ]
    if not paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", folder)
    return reader.parquet(*paths).select(*schema.names)


def overwrite_partitions(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write to a job's output directory, overwriting only the partitions present in ``rows``."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    )
    writer.parquet(folder, mode="overwrite")


def stream_table(
    spark: SparkSession,
    location: str,
    schema: Schema,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an append-only table as a stream and enforce the declared schema."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes)
    if location.startswith(CATALOG_PREFIX):
        return _enforce_schema(
            reader.table(location.removeprefix(CATALOG_PREFIX)), schema, location
        )
    has_files = files.has_data(spark, location)
    source_schema = spark.read.parquet(location).schema if has_files else to_ddl(schema)
    # The file stream source needs a directory or glob, so convert a single file's path to a glob.
    source_path = (
        re.sub(r"[^/]+$", r"{\g<0>}", location)
        if files.is_file(spark, location)
        else location
    )
    return _enforce_schema(
        reader.schema(source_schema).parquet(source_path), schema, location
    )


def _enforce_schema(rows: DataFrame, schema: Schema, location: str) -> DataFrame:
    return conform_to_schema(rows, with_stored_precision(schema, rows.schema), location)


class Warehouse:
    """Reads tables from a directory (``<root>/<name>.parquet``) or database (``table:<database>``).

    ``locations`` overrides the location of individual tables with a path or ``table:<name>``.
    ``root`` is optional if ``locations`` covers every table that a job reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str = "",
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.locations = dict(locations or {})
        if unknown_tables := self.locations.keys() - TABLES.keys():
            raise SchemaError(f"no table is called {', '.join(sorted(unknown_tables))}")

    def all_locations(self) -> list[str]:
        """Return the locations of all configured tables."""
        return [
            self.location(name) for name in (TABLES if self.root else self.locations)
        ]

    def location(self, name: str) -> str:
        """Resolve a table name to its path or catalog location."""
        if name in self.locations:
            return self.locations[name]
        if not self.root:
            raise SchemaError(f"neither a warehouse nor a location is given for {name}")
        if self.root.startswith(CATALOG_PREFIX):
            return f"{self.root}.{name}"
        return f"{self.root}/{name}.parquet"

    def table(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a table using its declared schema, or ``schema`` if given."""
        return read_table(self.spark, self.location(name), schema or TABLES[name])

    def tables(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read several tables into a dict keyed by name, validating all schemas up front."""
        # Listing files and reading Parquet footers is I/O-bound, so open the tables concurrently.
        dfs = run_concurrently(
            self.spark, *[partial(self.table, name) for name in names]
        )
        return dict(zip(names, dfs, strict=True))

    def stream(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        return stream_table(self.spark, self.location(name), schema or TABLES[name])
