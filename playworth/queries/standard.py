"""Standard campaign settings and the inputs shared by several named queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playworth.clustering.value_space import label_users, prepare_user_features
from playworth.config import Campaign, PlayScope
from playworth.operators.play import with_theo
from playworth.sources.warehouse import Warehouse

SCOPE = PlayScope(
    history_start=date(2025, 1, 1),
    kpi_start=date(2025, 12, 1),
    sites=tuple(f"SITE{number:02d}" for number in range(1, 13)),
    provider="STUDIO_A",
)
CAMPAIGN = Campaign(label="Active Players", scope=SCOPE)

MIN_WEEKLY_THEO = CAMPAIGN.segmentation.min_weekly_theo
SEED = CAMPAIGN.segmentation.seed

# Centroids of the current segments, as (log10(weekly theoretical win + 1), days per week).
SAVED_CENTROIDS = ((1.23, 1.0), (1.7, 2.0), (2.09, 3.0), (2.62, 5.0))

# Last gameplay date included in the standard reports.
REPORT_DATE = date(2026, 2, 1)

# Exclusive cutoff timestamp for the standard snapshot.
SNAPSHOT_CUTOFF = datetime(2026, 1, 5)


def load_gameplay_with_theo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all gameplay with theoretical win computed from the latest RTP rates."""
    warehouse = Warehouse(spark, data_dir)
    return with_theo(
        warehouse.table("gameplay"), warehouse.table("game_rtp"), SCOPE.default_rtp
    )


def load_cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded cohort rows that are eligible for clustering, with their features."""
    return prepare_user_features(
        Warehouse(spark, data_dir).table("cohort"), MIN_WEEKLY_THEO
    )


def load_clustered_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the rows of :func:`load_cohort_features` to clusters using the saved centroids."""
    return label_users(
        Warehouse(spark, data_dir).table("cohort"), SAVED_CENTROIDS, MIN_WEEKLY_THEO
    )
