"""Queries for contact eligibility, suppression reasons and consent history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playworth.config import ContactRules
from playworth.operators import consent, eligibility, eligibility_history
from playworth.operators.eligibility import ACCOUNT_TABLES, Tables
from playworth.operators.versions import CONSENT, HISTORIES, HistorySpec
from playworth.plans.publish import export_suppression_list
from playworth.sources.scratch import new_scratch_path
from playworth.sources.warehouse import Warehouse, write_table


def _load_account_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Warehouse(spark, data_dir).tables(ACCOUNT_TABLES)


def _registrations_sql(per_brand: bool) -> str:
    """Build SQL for each distinct registration with its current state and six eligibility checks."""

    def latest_version_sql(
        source: str, key_col: str, brand_col: str, time_col: str, value_cols: str
    ) -> str:
        return f"""(SELECT * FROM {source} QUALIFY row_number() OVER (
            PARTITION BY {key_col}{f", {brand_col}" if per_brand else ""}
            ORDER BY {time_col} DESC NULLS LAST, {brand_col}, {value_cols}) = 1)"""

    email_consent = "consent WHERE channel_type = 'Email' AND product_type = 'Casino'"
    consents = latest_version_sql(
        email_consent,
        "player_id",
        "brand_id",
        "marketing_consent_updated_at",
        "is_marketing_consent",
    )
    limits = latest_version_sql(
        "game_limits", "gp_id", "brandid", "updatedat", "casino, slot, livedealer"
    )
    flags = latest_version_sql(
        "accounts",
        "gp_id",
        "brand_id",
        "updated_at",
        "is_self_excluded, is_promotion_enabled",
    )
    statuses = latest_version_sql(
        "account_status", "gp_id", "brand_id", "updated_at", "status"
    )
    wallets = latest_version_sql(
        "wallets", "account_id", "brand_id", "updated_at", "is_active"
    )
    return f"""
    SELECT p.*, is_marketing_consent, casino, slot, livedealer, is_self_excluded,
           is_promotion_enabled, status, is_active,
           [is_marketing_consent IS TRUE, (casino OR slot OR livedealer) IS NOT TRUE,
            is_self_excluded IS NOT TRUE, is_promotion_enabled IS NOT FALSE,
            (status = 'ACTIVE') IS TRUE, is_active IS TRUE] AS passed
    FROM (SELECT DISTINCT id, gpid, accountid, brandid FROM players) p
    LEFT JOIN {consents} c ON c.player_id = p.id AND c.brand_id = p.brandid
    LEFT JOIN {limits} l ON l.gp_id = p.gpid AND l.brandid = p.brandid
    LEFT JOIN {flags} a ON a.gp_id = p.gpid AND a.brand_id = p.brandid
    LEFT JOIN {statuses} s ON s.gp_id = p.gpid AND s.brand_id = p.brandid
    LEFT JOIN {wallets} w ON w.account_id = p.accountid AND w.brand_id = p.brandid
    """


_REGISTRATIONS_QUERY = _registrations_sql(per_brand=False)
_CHECK_NAMES = (
    "['consent', 'game_limit', 'self_exclusion', 'promotions', 'status', 'wallet']"
)
_ELIGIBLE_PREDICATE = "gpid IS NOT NULL AND list_bool_and(passed)"


def latest_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest consent record for casino email marketing."""
    return consent.get_latest_consent(Warehouse(spark, data_dir).table("consent"))


LATEST_CONSENT_SQL = """
SELECT DISTINCT ON (player_id)
       player_id, brand_id, is_marketing_consent, marketing_consent_updated_at
FROM consent
WHERE player_id IS NOT NULL AND channel_type = 'Email' AND product_type = 'Casino'
ORDER BY marketing_consent_updated_at DESC NULLS LAST, brand_id, is_marketing_consent
"""


def player_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's current consent, limits, flags, status, wallet and eligibility."""
    return eligibility.build_registration_state(_load_account_tables(spark, data_dir))


PLAYER_CURRENT_STATE_SQL = f"""
SELECT * EXCLUDE (passed), {_ELIGIBLE_PREDICATE} AS is_eligible FROM ({_REGISTRATIONS_QUERY})
"""


def eligible_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players eligible to receive casino email."""
    return eligibility.eligible_players(_load_account_tables(spark, data_dir))


ELIGIBLE_PLAYERS_SQL = f"SELECT DISTINCT gpid AS gp_id FROM ({_REGISTRATIONS_QUERY}) WHERE {_ELIGIBLE_PREDICATE}"


def eligible_players_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible players in strict mode, where a restriction under any brand excludes a player."""
    return eligibility.eligible_players(
        _load_account_tables(spark, data_dir), ContactRules(strict=True)
    )


_RESTRICTIONS_QUERY = """
WITH limits AS (
    SELECT DISTINCT ON (gp_id, brandid) * FROM game_limits
    ORDER BY updatedat DESC NULLS LAST, casino, slot, livedealer
), flags AS (
    SELECT DISTINCT ON (gp_id, brand_id) * FROM accounts
    ORDER BY updated_at DESC NULLS LAST, is_self_excluded, is_promotion_enabled
)
SELECT gp_id, brandid AS brand_id, 'game_limit' AS restriction, updatedat AS version_time
FROM limits WHERE casino OR slot OR livedealer
UNION ALL SELECT gp_id, brand_id, 'self_exclusion', updated_at FROM flags WHERE is_self_excluded
UNION ALL SELECT gp_id, brand_id, 'promotions', updated_at FROM flags WHERE NOT is_promotion_enabled
"""

ELIGIBLE_PLAYERS_STRICT_SQL = f"""
SELECT gpid AS gp_id FROM ({_registrations_sql(per_brand=True)}) WHERE {_ELIGIBLE_PREDICATE}
EXCEPT SELECT gp_id FROM ({_RESTRICTIONS_QUERY})
"""


def restriction_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active restrictions on players who are still eligible under the standard rules."""
    return eligibility.find_restriction_leaks(_load_account_tables(spark, data_dir))


RESTRICTION_LEAKS_SQL = (
    f"SELECT * FROM ({_RESTRICTIONS_QUERY}) WHERE gp_id IN ({ELIGIBLE_PLAYERS_SQL})"
)


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players removed by each contact rule, applying the rules in order."""
    return eligibility.build_eligibility_funnel(_load_account_tables(spark, data_dir))


ELIGIBILITY_FUNNEL_SQL = f"""
WITH registrations AS ({_REGISTRATIONS_QUERY}), steps AS (
    SELECT step::INTEGER AS step, coalesce({_CHECK_NAMES}[step], 'registered') AS rule_name,
           (SELECT count(DISTINCT gpid) FROM registrations
            WHERE NOT list_contains(passed[1:step], false)) AS players_left
    FROM range(7) numbers(step)
)
SELECT *, coalesce(lag(players_left) OVER (ORDER BY step) - players_left, 0) AS players_removed
FROM steps
"""


def suppression_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the suppression list, with each player's failed rules, as CSV and return it."""
    return export_suppression_list(
        Warehouse(spark, data_dir), new_scratch_path(spark, "suppression")
    )


SUPPRESSION_LIST_SQL = f"""
WITH suppressed AS (
    SELECT gpid AS gp_id, list(passed) AS results FROM ({_REGISTRATIONS_QUERY})
    WHERE gpid IS NOT NULL GROUP BY gpid HAVING NOT bool_or(list_bool_and(passed))
)
SELECT gp_id,
       array_to_string([{_CHECK_NAMES}[test] FOR test IN range(1, 7)
                        IF NOT list_bool_and([passed[test] FOR passed IN results])], ',')
           AS reasons,
       len(results) AS registrations
FROM suppressed
"""


def audience_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players added to or removed from the contact list since the start of 2026."""
    return eligibility.compute_audience_changes(
        _load_account_tables(spark, data_dir), datetime(2026, 1, 1)
    )


AUDIENCE_CHANGES_SQL = f"""
WITH today AS ({ELIGIBLE_PLAYERS_SQL}), earlier AS (
    WITH consent AS (FROM consent WHERE (marketing_consent_updated_at >= '2026-01-01') IS NOT TRUE),
         game_limits AS (FROM game_limits WHERE (updatedat >= '2026-01-01') IS NOT TRUE),
         accounts AS (FROM accounts WHERE (updated_at >= '2026-01-01') IS NOT TRUE),
         account_status AS (FROM account_status WHERE (updated_at >= '2026-01-01') IS NOT TRUE),
         wallets AS (FROM wallets WHERE (updated_at >= '2026-01-01') IS NOT TRUE)
    {ELIGIBLE_PLAYERS_SQL}
)
SELECT gp_id, 'added' AS change_type FROM today ANTI JOIN earlier USING (gp_id)
UNION ALL SELECT gp_id, 'removed' FROM earlier ANTI JOIN today USING (gp_id)
"""


def eligibility_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's eligibility periods and why they ended, for auditing past mailings."""
    periods = eligibility_history.build_eligibility_periods(
        _load_account_tables(spark, data_dir)
    )
    return write_table(periods, new_scratch_path(spark, "eligibility-periods"))


def _as_of_join_sql(history: HistorySpec) -> str:
    """Build an as-of join to the history version in effect at a registration's ``instant``."""
    predicate = (
        "channel_type = 'Email' AND product_type = 'Casino'"
        if history is CONSENT
        else "true"
    )
    return f"""
    ASOF LEFT JOIN (
        SELECT DISTINCT ON (key, since) *, {history.key} AS key, {history.brand} AS brand,
               coalesce(epoch_us({history.time}), -(1::BIGINT << 62)) AS since
        FROM {history.name} WHERE {predicate} ORDER BY brand, {", ".join(history.values)}
    ) {history.name} ON {history.name}.key = p.{history.link} AND instant >= {history.name}.since"""


_CHANGE_TIMES_QUERY = " UNION ".join(
    f"""SELECT gpid, {history.time} AS moment FROM players
        JOIN {history.name} h ON h.{history.key} = {history.link}"""
    for history in HISTORIES
)
ELIGIBILITY_PERIODS_SQL = f"""
WITH assessed AS (
    SELECT gpid, moment, instant,
           [(consent.brand = p.brandid AND is_marketing_consent) IS TRUE,
            (game_limits.brand = p.brandid AND (casino OR slot OR livedealer)) IS NOT TRUE,
            (accounts.brand = p.brandid AND is_self_excluded) IS NOT TRUE,
            (accounts.brand = p.brandid AND NOT is_promotion_enabled) IS NOT TRUE,
            (account_status.brand = p.brandid AND status = 'ACTIVE') IS TRUE,
            (wallets.brand = p.brandid AND is_active) IS TRUE] AS passed
    FROM (SELECT *, coalesce(epoch_us(moment), -(1::BIGINT << 62)) AS instant
          FROM players JOIN ({_CHANGE_TIMES_QUERY}) USING (gpid)) p
    {"".join(map(_as_of_join_sql, HISTORIES))}
), turns AS (
    SELECT gpid, moment, instant, bool_or(list_bool_and(passed)) AS eligible,
           list(passed) AS results
    FROM assessed GROUP BY gpid, moment, instant
    QUALIFY eligible <> lag(eligible, 1, false) OVER (PARTITION BY gpid ORDER BY instant)
)
SELECT gpid AS gp_id, moment AS valid_from, lead(moment) OVER later AS valid_to,
       lead(array_to_string([name FOR name, place IN {_CHECK_NAMES}
                             IF NOT list_bool_and([one[place] FOR one IN results])], ','))
           OVER later AS ended_by
FROM turns WINDOW later AS (PARTITION BY gpid ORDER BY instant) QUALIFY eligible
"""


def consent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit table of each player's opt-in and opt-out periods."""
    periods = consent.build_consent_periods(Warehouse(spark, data_dir).table("consent"))
    return write_table(periods, new_scratch_path(spark, "consent-periods"))


CONSENT_PERIODS_SQL = """
WITH answers AS (
    SELECT DISTINCT ON (player_id, product_type, channel_type, valid_from)
           player_id, product_type, channel_type, marketing_consent_updated_at AS valid_from,
           is_marketing_consent IS TRUE AS opted_in
    FROM consent
    WHERE player_id IS NOT NULL AND product_type IS NOT NULL AND channel_type IS NOT NULL
      AND marketing_consent_updated_at IS NOT NULL
    ORDER BY brand_id, is_marketing_consent
), changes AS (
    FROM answers QUALIFY opted_in IS DISTINCT FROM lag(opted_in) OVER (
        PARTITION BY player_id, product_type, channel_type ORDER BY valid_from)
)
SELECT * EXCLUDE (opted_in),
       lead(valid_from) OVER (
           PARTITION BY player_id, product_type, channel_type ORDER BY valid_from) AS valid_to,
       opted_in
FROM changes
"""


def daily_consent_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opted-in players at the end of each day from 2025 on, by product and channel."""
    consent_history = Warehouse(spark, data_dir).table("consent")
    return consent.compute_daily_consent_reach(
        consent_history, date(2025, 1, 1), date(2026, 1, 31)
    )


DAILY_CONSENT_REACH_SQL = f"""
WITH period_days AS (
    SELECT *, unnest(range(DATE '2025-01-01', DATE '2026-02-01', INTERVAL 1 DAY)) AS morning
    FROM ({CONSENT_PERIODS_SQL})
), player_days AS (
    SELECT morning::DATE AS reach_date, product_type, channel_type, player_id,
           bool_or(opted_in AND valid_from < morning
                   AND (valid_to >= morning) IS NOT FALSE) AS was_in,
           bool_or(opted_in AND valid_from < morning + INTERVAL 1 DAY
                   AND (valid_to >= morning + INTERVAL 1 DAY) IS NOT FALSE) AS is_in
    FROM period_days GROUP BY ALL
)
SELECT reach_date, product_type, channel_type, count(*) FILTER (is_in) AS opted_in_players,
       count(*) FILTER (is_in AND NOT was_in) AS gained,
       count(*) FILTER (was_in AND NOT is_in) AS lost
FROM player_days GROUP BY ALL
"""
