"""Stage three: build the campaign ROI report from a published user list."""

from pyspark.sql import DataFrame, SparkSession

from playworth.config import Assumptions
from playworth.operators.roi import compute_campaign_roi
from playworth.sources.csv_files import write_report_csv
from playworth.sources.schemas import PRICED_USERS
from playworth.sources.scratch import materialise
from playworth.sources.warehouse import read_table, require_inputs_not_overwritten


def run_projection(
    spark: SparkSession,
    cohort_table: str,
    label: str,
    report_folder: str,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Write the single-row ROI report as CSV, overwriting any existing report, and return it."""
    require_inputs_not_overwritten(spark, [cohort_table], [report_folder])
    users = read_table(spark, cohort_table, PRICED_USERS)
    report = materialise(compute_campaign_roi(users, label, assumptions))
    write_report_csv(report, report_folder)
    return report
