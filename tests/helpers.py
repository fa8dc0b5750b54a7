"""Helpers for building small DataFrames and comparing results with DuckDB and output files."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from playworth.sources.schemas import TABLES, to_ddl

# Simulate large data on small inputs: many partitions, no broadcast joins, and a non-UTC time zone.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Santiago",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(6,4)": pa.decimal128(6, 4),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,5)": pa.decimal128(18, 5),
    "decimal(20,7)": pa.decimal128(20, 7),
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples in column order, or dicts that may omit null columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, rows, /, **schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, so the order does not depend on partitioning."""
    selected = df.select(*columns) if columns else df
    return _sort_rows(map(tuple, selected.collect()))


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the warehouse tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert rows are equal in any order: doubles within a tolerance, all other values exactly."""
    assert len(actual) == len(expected)
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        assert all(map(_values_match, got, wanted)), f"{tuple(got)} != {tuple(wanted)}"


def read_csv_folder(folder):
    """Read exported CSV files in path order without Spark, as a downstream consumer would."""
    records = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def write_csv_file(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_rows(rows):
    def sort_key(row):
        exact_key = [
            (value is None, 0 if isinstance(value, float | None) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
