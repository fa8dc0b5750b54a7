"""Stage two: build a user list with clusters and bonuses from the weekly CSV export."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.clustering.model_store import ModelStore, Tier
from playworth.clustering.points import Centroids
from playworth.clustering.segments import segment_users
from playworth.config import Segmentation
from playworth.operators.offers import DAYS_COL, THEO_COL, cluster_summary
from playworth.operators.users import build_user_features
from playworth.operators.weekly_export import (
    UNUSED_COLUMNS,
    clean_lines,
    get_rejected_lines,
)
from playworth.session import run_concurrently
from playworth.sources import files
from playworth.sources.csv_files import read_csv, write_csv, write_report_csv
from playworth.sources.schemas import WEEKLY_EXPORT
from playworth.sources.scratch import materialise, new_scratch_path
from playworth.sources.warehouse import write_table

log = logging.getLogger(__name__)


class MalformedExportError(ValueError):
    """Raised in strict mode when a line has a non-numeric theoretical win."""


class SegmentationResult(NamedTuple):
    """The stage's two output DataFrames, its reported metrics and the cluster centroids."""

    users: DataFrame
    summary: DataFrame
    audience_size: int
    chosen_k: int
    bonuses: dict[int, int]
    centres: Centroids
    converged: bool


def load_weekly_csv(
    spark: SparkSession,
    path: str,
    quarantine_folder: str,
    strict: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Read and clean a weekly CSV. The line number, stake and revenue columns are optional.

    Lines with an unparseable theoretical win are quarantined unchanged, so they can be corrected
    and resubmitted. If ``strict``, any such line fails the job after the quarantine is written.
    """
    files.require_disjoint_paths(spark, path, quarantine_folder)
    raw_lines = read_csv(
        spark, path, WEEKLY_EXPORT, "line_no", single_line, optional=UNUSED_COLUMNS
    )
    rejected = get_rejected_lines(raw_lines)
    write_csv(rejected, quarantine_folder)
    if strict and (line := rejected.orderBy("line_no").first()):
        raise MalformedExportError(
            f"line {line.line_no} of {path} has the theo_win {line.theo_win!r}; "
            f"all such lines are in {quarantine_folder}"
        )
    return clean_lines(raw_lines)


def select_audience(
    lines: DataFrame, min_weekly_theo: float, position: str = "line_no"
) -> DataFrame:
    """Compute features for users who meet ``min_weekly_theo``, and log the audience size."""
    # Most later steps read two of the twelve columns; a table allows column pruning, a checkpoint does not.
    folder = new_scratch_path(lines.sparkSession, "audience")
    users = write_table(build_user_features(lines, min_weekly_theo, position), folder)
    log.info("%d users are worth %g or more a week", users.count(), min_weekly_theo)
    return users


def segment_audience(
    audience: DataFrame,
    users_folder: str,
    summary_folder: str,
    settings: Segmentation,
    users_table: str | None = None,
) -> SegmentationResult:
    """Cluster an audience and assign bonuses; overwrite both CSVs and ``users_table``, if given."""
    users, chosen_k, centroids, converged = segment_users(audience, settings)
    tasks = [
        lambda: materialise(cluster_summary(users)),
        lambda: write_csv(users, users_folder, order_by=["ggpass_id"]),
    ]
    if users_table:
        tasks.append(lambda: write_table(users, users_table))
    summary, *_ = run_concurrently(audience.sparkSession, *tasks)
    write_report_csv(summary, summary_folder, order_by=["cluster"])

    clusters = sorted(summary.select("cluster", "cb_amount", "user_count").collect())
    bonuses = {row.cluster: row.cb_amount for row in clusters}
    audience_size = sum(row.user_count for row in clusters)
    k_source = "given" if settings.clusters else "elbow at"
    log.info(
        "%d users, %s k=%d, bonuses %s", audience_size, k_source, chosen_k, bonuses
    )
    return SegmentationResult(
        users, summary, audience_size, chosen_k, bonuses, centroids, converged
    )


def run_segmentation(
    spark: SparkSession,
    input_path: str,
    users_folder: str,
    summary_folder: str,
    settings: Segmentation = Segmentation(),
    quarantine_folder: str | None = None,
    strict: bool = False,
    single_line: bool = False,
) -> SegmentationResult:
    """Run the stage end to end. The quarantine folder defaults to ``<users_folder>_rejected``."""
    quarantine_folder = quarantine_folder or f"{users_folder.rstrip('/')}_rejected"
    files.require_disjoint_paths(
        spark, input_path, users_folder, summary_folder, quarantine_folder
    )
    lines = load_weekly_csv(spark, input_path, quarantine_folder, strict, single_line)
    audience = select_audience(lines, settings.min_weekly_theo)
    return segment_audience(audience, users_folder, summary_folder, settings)


def save_segments(
    result: SegmentationResult, store: ModelStore, model_date: date
) -> None:
    """Save a segmentation's centroids and bonuses as the model for ``model_date``."""
    cluster_sizes = dict(result.summary.select("cluster", "user_count").collect())
    tiers = [
        Tier(cluster, *centroid, cluster_sizes[cluster], None, result.bonuses[cluster])
        for cluster, centroid in enumerate(result.centres, 1)
    ]
    store.save(model_date, tiers)


def run_tier_pricing(
    spark: SparkSession,
    input_path: str,
    folder: str,
    settings: Segmentation,
    model_name: str,
    model_date: date,
) -> DataFrame:
    """Run the stage in ``folder``, save its model under ``models``, and return each user's tier.

    Each row has the user's two averages, the tier's bonus and centroid, and a convergence flag.
    """
    files.require_disjoint_paths(spark, input_path, folder)
    store = ModelStore(spark, f"{folder}/models", model_name)
    result = run_segmentation(
        spark, input_path, f"{folder}/users", f"{folder}/summary", settings
    )
    save_segments(result, store, model_date)
    centroid_cols = ("centre_log_theo", "centre_days")
    return (
        result.users.join(
            store.read([model_date]).select("cluster", *centroid_cols),
            "cluster",
            "left",
        )
        .select("ggpass_id", "cluster", "cb_amount", THEO_COL, DAYS_COL, *centroid_cols)
        .withColumn("converged", F.lit(result.converged))
    )
