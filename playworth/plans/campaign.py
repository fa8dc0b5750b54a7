"""Run the extraction, segmentation and projection stages as a single resumable pipeline.

The output folder contains the CSV exports ``weekly_kpi``, ``segmented_users``, ``cluster_summary``
and ``roi_report``, the cluster centroids in ``centres.json``, and the intermediate Parquet tables
passed between stages under ``tables``.
"""

import json
import logging
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from playworth.clustering.value_space import save_centroids
from playworth.config import Campaign
from playworth.operators.weekly_export import normalise_weekly_rows
from playworth.operators.weekly_kpi import EXTRACT_TABLES, weekly_kpi
from playworth.plans.project import run_projection
from playworth.plans.segment import segment_audience, select_audience
from playworth.sources import files
from playworth.sources.csv_files import write_csv
from playworth.sources.warehouse import (
    Warehouse,
    require_inputs_not_overwritten,
    write_table,
)

log = logging.getLogger(__name__)


def plan_campaign(
    warehouse: Warehouse, campaign: Campaign, output_folder: str
) -> DataFrame:
    """Run the full pipeline on the raw tables and return the ROI report.

    An interrupted run resumes from its first incomplete stage. If the previous run completed or
    the settings changed, all stages are recomputed so that stale results are never reused.
    """
    spark = warehouse.spark
    source_paths = [warehouse.location(name) for name in EXTRACT_TABLES]
    require_inputs_not_overwritten(spark, source_paths, [output_folder])
    tables = warehouse.tables(EXTRACT_TABLES)
    weekly_path = f"{output_folder}/tables/weekly_kpi"
    cohort_path = f"{output_folder}/tables/cohort"

    def run_extract_stage() -> None:
        weekly = write_table(
            weekly_kpi(tables, campaign.scope, campaign.rules), weekly_path
        )
        write_csv(weekly, f"{output_folder}/weekly_kpi")

    def run_segment_stage() -> None:
        settings = campaign.segmentation
        weekly = normalise_weekly_rows(spark.read.parquet(weekly_path))
        audience = select_audience(
            weekly, settings.min_weekly_theo, position="game_week"
        )
        export_paths = (
            f"{output_folder}/segmented_users",
            f"{output_folder}/cluster_summary",
        )
        result = segment_audience(audience, *export_paths, settings, cohort_path)
        save_centroids(spark, f"{output_folder}/centres.json", result.centres)

    checkpoint = _RunCheckpoint(
        spark, f"{output_folder}/_progress.json", f"{source_paths} {campaign}"
    )
    checkpoint.run_once("extract", run_extract_stage)
    checkpoint.run_once("segment", run_segment_stage)
    report = run_projection(
        spark,
        cohort_path,
        campaign.label,
        f"{output_folder}/roi_report",
        campaign.assumptions,
    )
    checkpoint.reset()
    return report


class _RunCheckpoint:
    """Track the current run's completed stages in a JSON file stored alongside its outputs."""

    def __init__(self, spark: SparkSession, path: str, settings: str) -> None:
        self._spark = spark
        self._path = path
        self._settings = settings
        self._finished: list[str] = []
        # Start from scratch if the checkpoint is missing or was truncated by an interrupted write.
        with suppress(FileNotFoundError, json.JSONDecodeError):
            state = files.read_json(spark, path)
            if state["settings"] == settings:
                self._finished = state["finished"]
        self._save()

    def run_once(self, name: str, stage: Callable[[], None]) -> None:
        if name in self._finished:
            log.info("stage %s was finished before the stop", name)
            return
        stage()
        self._finished.append(name)
        self._save()

    def reset(self) -> None:
        self._finished = []
        self._save()

    def _save(self) -> None:
        state = {"settings": self._settings, "finished": self._finished}
        files.write_json(self._spark, self._path, state)
