"""Create small DataFrames from literals without starting Python workers."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    """Create a small DataFrame with the given column names and SQL types."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in columns.items())
    parsed_records = F.from_json(
        F.lit(json.dumps(records)), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_records))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)
