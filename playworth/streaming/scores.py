"""Reassign users to clusters using saved centroids as weekly CSV files arrive."""

from pyspark.sql import DataFrame, SparkSession

from playworth.clustering.assignment import nearest_cluster
from playworth.clustering.points import Centroids
from playworth.clustering.value_space import FEATURES, add_features
from playworth.operators.users import compute_user_averages, meets_theo_threshold
from playworth.operators.weekly_export import (
    UNUSED_COLUMNS,
    clean_lines,
    get_rejected_lines,
)
from playworth.sources.csv_files import stream_csv, write_csv
from playworth.sources.keyed_table import KeyedTable
from playworth.sources.schemas import WEEKLY_RAW
from playworth.streaming.job import Flow, StreamJob


def build_segment_scores_job(
    spark: SparkSession,
    input_dir: str,
    centroids: Centroids,
    min_weekly_theo: float,
    folder: str,
    single_line: bool = False,
) -> StreamJob:
    """Build a job that maintains weekly averages and ``cluster`` for users meeting the threshold.

    Users whose average falls below ``min_weekly_theo`` are deleted from the table. Rows with an
    unparseable theoretical win are written to ``quarantine``, in one subfolder per batch.
    """
    raw_df = stream_csv(
        spark, input_dir, WEEKLY_RAW, single_line=single_line, optional=UNUSED_COLUMNS
    )
    scores = (
        add_features(compute_user_averages(clean_lines(raw_df)))
        .withColumn("cluster", nearest_cluster(FEATURES, centroids))
        .drop(*FEATURES)
    )
    table = KeyedTable(spark, f"{folder}/scores", scores.schema, ["ggpass_id"])

    def upsert_scores(batch: DataFrame, _: int) -> None:
        table.upsert(batch, deleted=~meets_theo_threshold(min_weekly_theo))

    def write_quarantine(batch: DataFrame, batch_id: int) -> None:
        write_csv(batch, f"{folder}/quarantine/batch={batch_id}")

    flows = [
        Flow("scores", scores, upsert_scores),
        Flow("quarantine", get_rejected_lines(raw_df), write_quarantine),
    ]
    return StreamJob(folder, flows, table.read)
