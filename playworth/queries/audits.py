"""Data quality audits of source records that are dropped, repaired or resolved by a tie-break."""

from pyspark.sql import DataFrame, SparkSession

from playworth.operators import audits, weekly_kpi
from playworth.operators.eligibility import ACCOUNT_TABLES
from playworth.operators.versions import HISTORIES
from playworth.operators.weekly_export import audit_lines
from playworth.plans.freeze import freeze_sources
from playworth.queries.extraction import ASSESSED_PLAY_SQL
from playworth.queries.segmentation import PARSED_LINES_SQL
from playworth.queries.standard import SCOPE, SNAPSHOT_CUTOFF
from playworth.sources.schemas import INGESTED_GAMEPLAY, TABLES, WEEKLY_COLUMNS
from playworth.sources.scratch import new_scratch_path
from playworth.sources.warehouse import Warehouse


def weekly_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly export lines that the loader would reject, repair or double-count."""
    return audit_lines(Warehouse(spark, data_dir).table("weekly_export"))


WEEKLY_EXPORT_AUDIT_SQL = f"""
WITH lines AS ({PARSED_LINES_SQL})
SELECT line_no, 'theo_missing' AS problem, theo_win AS cell FROM lines WHERE theo_missing
UNION ALL SELECT line_no, 'theo_unreadable', theo_win FROM lines WHERE theo IS NULL
UNION ALL SELECT line_no, 'days_unreadable', days_played FROM lines WHERE days IS NULL
UNION ALL SELECT line_no, 'days_out_of_range', days_played FROM lines WHERE days < 1 OR days > 7
UNION ALL SELECT line_no, 'no_user', ggpass_id FROM lines WHERE coalesce(ggpass_id, '') = ''
UNION ALL SELECT line_no, 'bad_week', game_week FROM lines WHERE week IS NULL
UNION ALL SELECT line_no, 'repeated', NULL FROM lines
          QUALIFY line_no > min(line_no) OVER (PARTITION BY {", ".join(WEEKLY_COLUMNS)})
"""


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unmatched join keys for each join in the extraction."""
    return audits.audit_source_keys(
        Warehouse(spark, data_dir).tables(weekly_kpi.EXTRACT_TABLES)
    )


SOURCE_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}.{key}' AS source_column, count(*) AS row_count,
           count(*) - count(k) AS null_rows, count(k) FILTER (orphan) AS orphan_rows,
           count(DISTINCT k) FILTER (orphan) AS orphan_keys,
           (SELECT count(DISTINCT t.{target_key}) FROM {target} t
            ANTI JOIN {source} s ON s.{key} = t.{target_key}) AS unused_keys
    FROM (SELECT {key} AS k, ({key} IN (SELECT {target_key} FROM {target})) IS NOT TRUE AS orphan
          FROM {source})
    """
    for source, key, target, target_key in (
        ("consent", "player_id", "players", "id"),
        ("game_limits", "gp_id", "players", "gpid"),
        ("accounts", "gp_id", "players", "gpid"),
        ("account_status", "gp_id", "players", "gpid"),
        ("wallets", "account_id", "players", "accountid"),
        ("gameplay", "gp_id", "players", "gpid"),
        ("gameplay", "game_type", "game_rtp", "game_code"),
    )
)


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys whose current state depends on a tie-break between versions with equal timestamps."""
    table_names = [history.name for history in HISTORIES]
    return audits.find_version_conflicts(Warehouse(spark, data_dir).tables(table_names))


VERSION_CONFLICTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS history, {key} AS key_id, {time} AS version_time, count(*) AS variants
    FROM (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL AND {condition}
          QUALIFY rank() OVER (PARTITION BY {key} ORDER BY {time} DESC NULLS LAST) = 1)
    GROUP BY {key}, {time} HAVING count(*) > 1
    """
    for table, key, time, condition in (
        (
            "consent",
            "player_id",
            "marketing_consent_updated_at",
            "channel_type = 'Email' AND product_type = 'Casino'",
        ),
        ("game_limits", "gp_id", "updatedat", "true"),
        ("accounts", "gp_id", "updated_at", "true"),
        ("account_status", "gp_id", "updated_at", "true"),
        ("wallets", "account_id", "updated_at", "true"),
    )
)


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw gameplay rows and stakes by outcome: kept in the extract or dropped by one rule."""
    tables = Warehouse(spark, data_dir).tables([*ACCOUNT_TABLES, "gameplay"])
    return weekly_kpi.reconcile_extract(tables, SCOPE)


EXTRACT_RECONCILIATION_SQL = f"""
WITH assessed AS (
    SELECT *, CASE WHEN NOT recent THEN 'date' WHEN NOT on_site THEN 'site'
                   WHEN provider IS DISTINCT FROM '{SCOPE.provider}' THEN 'provider'
                   WHEN NOT eligible THEN 'ineligible' WHEN NOT unambiguous THEN 'nickname'
              END AS dropped_by
    FROM ({ASSESSED_PLAY_SQL})
), weighed AS (
    SELECT *, sum(bet) OVER (PARTITION BY dropped_by, game_week, ggpass_id, nickname, brand_id,
                                          site_id, top_category) AS week_bet
    FROM assessed
)
SELECT coalesce(dropped_by, if(week_bet > 0, 'kept', 'no_stake')) AS outcome, count(*) AS row_count,
       count(DISTINCT gp_id) AS player_count, sum(bet)::DECIMAL(28,5) AS bet
FROM weighed GROUP BY ALL
"""


def snapshot_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the eight source tables as of a cutoff, and return per-column statistics."""
    folder = new_scratch_path(spark, "snapshot")
    return freeze_sources(Warehouse(spark, data_dir), SNAPSHOT_CUTOFF, folder)


def _column_counts_sql(table: str, time: str) -> str:
    from_clause = (
        f"FROM {table} WHERE ({time} < TIMESTAMP '{SNAPSHOT_CUTOFF}') IS NOT FALSE"
    )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
            {from_clause}"""
        for column in (INGESTED_GAMEPLAY if table == "gameplay" else TABLES[table])
    )


SNAPSHOT_MANIFEST_SQL = " UNION ALL ".join(
    [
        _column_counts_sql("players", "NULL"),
        *(_column_counts_sql(history.name, history.time) for history in HISTORIES),
        _column_counts_sql("game_rtp", "updated_at"),
        _column_counts_sql("gameplay", "loaded_at"),
    ]
)
