"""Load raw gameplay deliveries into a fact table partitioned by day."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playworth.functions.money import sum_money_columns
from playworth.functions.nulls import all_not_null
from playworth.operators.joins import union_by_name
from playworth.sources import files
from playworth.sources.schemas import INGESTED_GAMEPLAY, conform_to_schema, to_ddl
from playworth.sources.warehouse import read_output_or_empty, overwrite_partitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GameplayStore:
    """A warehouse folder's ``gameplay.parquet``, with its quarantine and delivery receipts.

    Within each day every delivery has a partition of its own. Late rows are thereby added to
    their day without rewriting it, and a delivery that is loaded again after a stop replaces
    whatever it had written before.
    """

    spark: SparkSession
    folder: str

    def load(self, delivery: DataFrame, name: str) -> bool:
        """Load a delivery under its unique name. Return ``False`` if it was already loaded."""
        files.require_valid_file_name(name)
        marker_path = f"{self.folder}/gameplay_receipts/{name}.json"
        if files.exists(self.spark, marker_path):
            log.info("delivery %s is loaded already", name)
            return False

        rows = conform_to_schema(delivery, INGESTED_GAMEPLAY, f"delivery {name}")
        rows = rows.withColumn("delivery", F.lit(name))
        is_valid = all_not_null("aggregated_at", "gp_id")
        reason = F.when(F.isnull("aggregated_at"), "no_date").otherwise("no_player")
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        facts = rows.where(is_valid).hint("rebalance", "aggregated_at")
        overwrite_partitions(facts, self._facts, "aggregated_at", "delivery")
        rejected = rows.where(~is_valid).withColumn("reason", reason)
        overwrite_partitions(rejected, self._quarantine, "delivery")
        files.write_json(
            self.spark, marker_path, {"loaded_at": datetime.now(UTC).isoformat()}
        )
        return True

    def facts(self) -> DataFrame:
        """Read the gameplay fact table, including each row's source ``delivery``."""
        return self._read(self._facts, delivery="string")

    def quarantined(self) -> DataFrame:
        """Read the rows quarantined for a null date or player id, with the rejection ``reason``."""
        return self._read(self._quarantine, reason="string", delivery="string")

    def totals(self) -> DataFrame:
        """Compute row counts and amounts per day and ``outcome`` for source reconciliation."""
        stored = self.facts().withColumn("reason", F.lit("stored"))
        return (
            union_by_name([stored, self.quarantined()])
            .groupBy("aggregated_at", F.col("reason").alias("outcome"))
            .agg(
                F.count("*").alias("row_count"),
                *sum_money_columns(stored, "bet", "ggr"),
            )
        )

    @property
    def _facts(self) -> str:
        return f"{self.folder}/gameplay.parquet"

    @property
    def _quarantine(self) -> str:
        return f"{self.folder}/gameplay_quarantine.parquet"

    def _read(self, path: str, **extra_columns: str) -> DataFrame:
        schema = StructType.fromDDL(to_ddl({**INGESTED_GAMEPLAY, **extra_columns}))
        return read_output_or_empty(self.spark, path, schema)
