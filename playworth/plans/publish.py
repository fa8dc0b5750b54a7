"""Publish user lists to the campaign table and export them to the mailing system."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.config import ContactRules, OfferPolicy
from playworth.operators.eligibility import ACCOUNT_TABLES, build_suppression_list
from playworth.operators.experiments import assign_holdout
from playworth.operators.uploads import RAW_UPLOAD_SCHEMA, validate_and_price_upload
from playworth.operators.versions import get_first_per_key
from playworth.sources import files
from playworth.sources.csv_files import read_csv, write_csv
from playworth.sources.schemas import COHORT
from playworth.sources.scratch import materialise
from playworth.sources.warehouse import Warehouse, get_table_paths, write_table


def export_user_list(users: DataFrame, folder: str) -> None:
    """Write a user list as CSV, sorted by user ID, at full precision."""
    write_csv(users, folder, order_by=["ggpass_id", "row_no"])


def publish_user_list(
    spark: SparkSession,
    csv_path: str,
    cohort_table: str,
    quarantine_folder: str,
    single_line: bool = False,
) -> DataFrame:
    """Overwrite the campaign table with the first CSV row for each user, and return the table.

    Rows with a null or duplicate user ID are quarantined with a ``reason``. A list without
    ``row_no``, such as the segmentation output, is numbered in file order. The whole file is
    parsed before anything is overwritten, so a malformed upload leaves the table unchanged.
    """
    files.require_disjoint_paths(
        spark, csv_path, quarantine_folder, *get_table_paths(spark, cohort_table)
    )
    rows = materialise(read_csv(spark, csv_path, COHORT, "row_no", single_line))
    deduplicated = get_first_per_key(
        rows.where(F.isnotnull("ggpass_id")), "ggpass_id", "row_no"
    )
    published = write_table(deduplicated, cohort_table)
    reason = F.when(F.isnull("ggpass_id"), "no_user").otherwise("repeated_user")
    rejected = rows.join(published, "row_no", "left_anti").withColumn("reason", reason)
    write_csv(rejected, quarantine_folder)
    return published


def import_user_list(
    spark: SparkSession,
    csv_path: str,
    cohort_table: str,
    quarantine_folder: str,
    policy: OfferPolicy = OfferPolicy(),
    single_line: bool = False,
) -> DataFrame:
    """Overwrite the campaign table with a spreadsheet-exported user list, restoring its bonuses.

    Returns every uploaded row with its ``outcome``. Rejected rows overwrite the quarantine folder,
    keeping their raw values and using the outcome as their ``reason``.
    """
    files.require_disjoint_paths(
        spark, csv_path, quarantine_folder, *get_table_paths(spark, cohort_table)
    )
    raw_rows = materialise(
        read_csv(spark, csv_path, RAW_UPLOAD_SCHEMA, "row_no", single_line)
    )
    rows = validate_and_price_upload(raw_rows, policy)
    is_loaded = F.col("outcome") == "loaded"
    write_table(rows.where(is_loaded).drop("outcome", "cells"), cohort_table)
    rejected = rows.where(~is_loaded).select(
        "cells.*", F.col("outcome").alias("reason")
    )
    write_csv(rejected, quarantine_folder)
    return rows.drop("cells")


def export_suppression_list(
    warehouse: Warehouse, folder: str, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Overwrite the mailing system's suppression list, and return it."""
    suppressed = materialise(
        build_suppression_list(warehouse.tables(ACCOUNT_TABLES), rules)
    )
    write_csv(suppressed, folder)
    return suppressed


def export_holdout(
    users: DataFrame, folder: str, control_share: Fraction, seed: int
) -> DataFrame:
    """Split users into ``mailing`` and ``control`` groups, write both, and return the assignments."""
    assignments = materialise(assign_holdout(users, control_share, seed))
    write_csv(
        assignments.where(~F.col("is_control")).drop("is_control"), f"{folder}/mailing"
    )
    write_csv(assignments.where("is_control").drop("is_control"), f"{folder}/control")
    return assignments
