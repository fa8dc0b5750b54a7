"""Data quality checks for source table issues that silently affect the extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.config import ContactRules
from playworth.operators.eligibility import Tables, filter_relevant_versions
from playworth.operators.joins import union_by_name
from playworth.operators.versions import HISTORIES

# One (source table, source column, target table, target column) entry per join in the extraction.
_FOREIGN_KEYS = (
    *((history.name, history.key, "players", history.link) for history in HISTORIES),
    ("gameplay", "gp_id", "players", "gpid"),
    ("gameplay", "game_type", "game_rtp", "game_code"),
)


def audit_source_keys(tables: Tables) -> DataFrame:
    """Count null, orphan and unused keys for each extraction join, ignoring brands and dates."""
    return union_by_name(
        compute_key_coverage(
            tables[source], source_column, tables[target], target_column
        ).select(F.lit(f"{source}.{source_column}").alias("source_column"), "*")
        for source, source_column, target, target_column in _FOREIGN_KEYS
    )


def compute_key_coverage(
    source: DataFrame, source_column: str, target: DataFrame, target_column: str
) -> DataFrame:
    """Return one row of referential integrity metrics for a foreign key column."""
    source_keys = source.select(
        F.col(source_column).alias("key"), F.lit(True).alias("used")
    )
    target_keys = target.select(
        F.col(target_column).alias("key"), F.lit(True).alias("defined")
    )
    key_counts = (
        union_by_name([source_keys, target_keys.dropna()])
        .groupBy("key")
        .agg(F.count("used").alias("uses"), F.count("defined").alias("definitions"))
    )
    is_orphan = F.isnotnull("key") & (F.col("definitions") == 0)
    return key_counts.agg(
        F.sum("uses").alias("row_count"),
        F.sum(F.when(F.isnull("key"), F.col("uses"))).alias("null_rows"),
        F.sum(F.when(is_orphan, F.col("uses"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.count_if(F.col("uses") == 0).alias("unused_keys"),
    ).fillna(0)


def find_version_conflicts(
    tables: Tables, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Find keys with conflicting versions at their latest timestamp, counted in ``variants``.

    The current state of these keys depends on a tie-breaker. If all of a key's timestamps are
    null, all of its versions tie.
    """
    versions = union_by_name(
        filter_relevant_versions(tables[history.name], history, rules).select(
            F.lit(history.name).alias("history"),
            F.col(history.key).alias("key_id"),
            F.col(history.time).alias("version_time"),
            F.col(history.brand).alias("brand_id"),
            *history.values,
        )
        for history in HISTORIES
    )
    return (
        versions.distinct()
        .groupBy("history", "key_id", "version_time")
        .agg(F.count("*").alias("variants"))
        .groupBy("history", "key_id")
        .agg(F.max(F.struct("version_time", "variants")).alias("newest"))
        .select("history", "key_id", "newest.*")
        .where(F.col("variants") > 1)
    )
