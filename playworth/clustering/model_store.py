"""Store segmentation models in a Parquet table partitioned by model name and date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playworth.clustering.points import Centroids
from playworth.functions.literals import create_literal_df
from playworth.sources import files
from playworth.sources.schemas import Schema, to_ddl
from playworth.sources.warehouse import read_day_partitions

_TIER_SCHEMA: Schema = {
    "cluster": "int",
    "centre_log_theo": "double",
    "centre_days": "double",
    "point_count": "bigint",
    "drift": "double",
    "cb_amount": "bigint",
}
_MODEL_DATE_COLUMN = "model_date"


class Tier(NamedTuple):
    """One cluster of a model. ``drift`` is its centroid's distance from an earlier model's."""

    cluster: int
    centre_log_theo: float
    centre_days: float
    point_count: int
    drift: float | None
    cb_amount: int | None


@dataclass(frozen=True)
class ModelStore:
    """Read and write the versions of model ``name`` in a table partitioned by name and date."""

    spark: SparkSession
    table: str
    name: str

    def __post_init__(self) -> None:
        files.require_valid_file_name(self.name)

    def save(self, model_date: date, tiers: Sequence[Tier]) -> None:
        """Write the model for ``model_date``, overwriting that partition if it exists."""
        writer = create_literal_df(self.spark, tiers, **_TIER_SCHEMA).write.mode(
            "overwrite"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self._folder}/{_MODEL_DATE_COLUMN}={model_date}")

    def dates(self) -> list[date]:
        """Return the dates of the partitions that have a ``_SUCCESS`` marker, in order."""
        return [
            date.fromisoformat(partition.removeprefix(f"{_MODEL_DATE_COLUMN}="))
            for partition in files.list_child_names(self.spark, self._folder)
            if files.exists(self.spark, f"{self._folder}/{partition}/_SUCCESS")
        ]

    def read(self, model_dates: Sequence[date]) -> DataFrame:
        """Read the models for the given dates, with one row per ``model_date`` and cluster."""
        schema = StructType.fromDDL(
            to_ddl({_MODEL_DATE_COLUMN: "date", **_TIER_SCHEMA})
        )
        return read_day_partitions(
            self.spark,
            self._folder,
            schema,
            _MODEL_DATE_COLUMN,
            list(map(str, model_dates)),
        )

    def centres(self, as_of: date = date.max) -> Centroids:
        """Return the latest centroids up to ``as_of`` in cluster order; empty if there are none."""
        latest_dates = [
            model_date for model_date in self.dates() if model_date <= as_of
        ][-1:]
        tiers = sorted(self.read(latest_dates).drop(_MODEL_DATE_COLUMN).collect())
        return tuple((tier.centre_log_theo, tier.centre_days) for tier in tiers)

    @property
    def _folder(self) -> str:
        return f"{self.table}/model_name={self.name}"
