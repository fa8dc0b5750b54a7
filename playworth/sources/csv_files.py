"""Readers and writers for the CSV files exchanged between jobs and exported to staff.

The dialect is RFC 4180 in UTF-8 with a header. Strings round-trip unchanged, including leading and
trailing whitespace, quotes, backslashes and line breaks. Multiline CSV files are not splittable,
so large exports are written as many files of bounded size. A large external file can be read in
parallel by setting ``single_line``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playworth.functions.frames import preceding_frame
from playworth.functions.text import strip_thousands_separators
from playworth.sources import files
from playworth.sources.schemas import Schema, require_columns
from playworth.sources.scratch import materialise
from playworth.sources.warehouse import MAX_BYTES_PER_BATCH

MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fail fast on mismatched headers or records with the wrong number of fields, rather than reading
# values into the wrong columns.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def write_csv(rows: DataFrame, folder: str, order_by: Sequence[str] = ()) -> None:
    """Overwrite a CSV export. ``order_by`` sorts rows globally, across files in name order."""
    files.require_safe_to_overwrite(rows.sparkSession, folder)
    ordered_df = rows.orderBy(*order_by) if order_by else rows
    # Cast decimals to strings, as the CSV writer would format a decimal zero as 0E-7.
    decimal_columns = [
        name for name, dtype in rows.dtypes if dtype.startswith("decimal")
    ]
    output_df = ordered_df.withColumns(
        {name: F.col(name).try_cast("string") for name in decimal_columns}
    )
    output_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(
        folder, "overwrite"
    )


def write_report_csv(
    report_df: DataFrame, folder: str, order_by: Sequence[str] = ()
) -> None:
    """Write a small report as a single CSV file, overwriting any previous output."""
    single_partition_df = report_df.repartition(1)
    write_csv(
        (
            single_partition_df.sortWithinPartitions(*order_by)
            if order_by
            else single_partition_df
        ),
        folder,
    )


def read_raw_csv(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory as string columns named by its header."""
    return spark.read.options(**_READ_OPTIONS).csv(path, multiLine=not single_line)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    position: str | None = None,
    single_line: bool = False,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the schema's columns by header name, ignoring column order and case.

    A missing column fails up front, and a value that cannot be cast to its declared type fails
    when it is read. Numbers may contain thousands separators. ``optional`` columns are read only
    if present. If the ``position`` column is absent, it is generated by numbering the records in
    file order. The result is checkpointed, so the files are parsed only once.
    """
    raw_df = read_raw_csv(spark, path, single_line)
    schema = _drop_missing_optional_columns(schema, optional, raw_df.columns)
    require_columns(raw_df.columns, [name for name in schema if name != position], path)
    if position and position not in map(str.lower, raw_df.columns):
        return _cast_to_schema(_add_line_numbers(raw_df, position), schema, path)
    return _cast_to_schema(materialise(raw_df.select(*schema)), schema, path)


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    max_bytes: int = MAX_BYTES_PER_BATCH,
    single_line: bool = False,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Stream a directory of CSV files with identical headers, selecting schema columns by name."""
    has_files = files.has_data(spark, folder)
    header = (
        read_raw_csv(spark, folder, single_line).columns if has_files else list(schema)
    )
    schema = _drop_missing_optional_columns(schema, optional, header)
    require_columns(header, schema, folder)
    raw_schema = StructType([StructField(name, StringType()) for name in header])
    reader = spark.readStream.schema(raw_schema).options(
        **_READ_OPTIONS, maxBytesPerTrigger=max_bytes
    )
    return _cast_to_schema(
        reader.csv(folder, multiLine=not single_line), schema, folder
    )


def _drop_missing_optional_columns(
    schema: Schema, optional: Sequence[str], header: Sequence[str]
) -> Schema:
    missing = set(optional) - set(map(str.lower, header))
    return {name: sql_type for name, sql_type in schema.items() if name not in missing}


def _cast_to_schema(raw_df: DataFrame, schema: Schema, source: str) -> DataFrame:
    def parse_column(name: str, sql_type: str) -> Column:
        value = F.col(name)
        if sql_type == "string":
            return value
        cast_error = F.raise_error(
            F.concat(F.lit(f"in {source}, {name} is not {sql_type}: "), value)
        )
        return F.when(
            value != "",
            F.coalesce(
                strip_thousands_separators(value).try_cast(sql_type), cast_error
            ),
        )

    return raw_df.select(
        *[parse_column(name, sql_type).alias(name) for name, sql_type in schema.items()]
    )


def _add_line_numbers(raw_df: DataFrame, position: str) -> DataFrame:
    """Number the records across all files in name order, starting at 2 (line 1 is the header)."""
    # A single task reads each file block in order, so records within a block get consecutive IDs.
    block = F.struct(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("start")
    )
    row_id = F.monotonically_increasing_id()
    records_df = materialise(raw_df.withColumns({"_block": block, "_serial": row_id}))
    preceding_count = F.sum("size").over(preceding_frame(Window.orderBy("_block")))
    first_line = 2 + F.coalesce(preceding_count, F.lit(0))
    offsets_df = (
        records_df.groupBy("_block")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .select("_block", (first_line - F.col("first_serial")).alias("_shift"))
    )
    line_number = (F.col("_serial") + F.col("_shift")).cast("string")
    # Safe to broadcast: one offset per block is no larger than the file list Spark already holds.
    return records_df.join(F.broadcast(offsets_df), "_block").withColumn(
        position, line_number
    )
