"""Tests that each named query with reference SQL matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playworth.queries import (
    audience,
    audits,
    clusters,
    compliance,
    economics,
    extraction,
    offers,
    reports,
    segmentation,
    streams,
)
from tests.helpers import (
    MULTI_PARTITION_CONF,
    assert_matches_sql,
    connect_duckdb,
    session_settings,
)

REFERENCE_SQL_BY_QUERY = {
    audience.latest_consent: audience.LATEST_CONSENT_SQL,
    audience.player_current_state: audience.PLAYER_CURRENT_STATE_SQL,
    audience.eligible_players: audience.ELIGIBLE_PLAYERS_SQL,
    audience.eligible_players_strict: audience.ELIGIBLE_PLAYERS_STRICT_SQL,
    audience.eligibility_funnel: audience.ELIGIBILITY_FUNNEL_SQL,
    audience.suppression_list: audience.SUPPRESSION_LIST_SQL,
    audience.restriction_leaks: audience.RESTRICTION_LEAKS_SQL,
    audience.audience_changes: audience.AUDIENCE_CHANGES_SQL,
    audience.eligibility_periods: audience.ELIGIBILITY_PERIODS_SQL,
    audience.consent_periods: audience.CONSENT_PERIODS_SQL,
    audience.daily_consent_reach: audience.DAILY_CONSENT_REACH_SQL,
    compliance.play_while_self_excluded: compliance.PLAY_WHILE_SELF_EXCLUDED_SQL,
    compliance.scrub_cohort: compliance.SCRUB_COHORT_SQL,
    compliance.offers_to_self_excluded: compliance.OFFERS_TO_SELF_EXCLUDED_SQL,
    compliance.repeated_bonus_claims: compliance.REPEATED_BONUS_CLAIMS_SQL,
    audits.weekly_export_audit: audits.WEEKLY_EXPORT_AUDIT_SQL,
    audits.source_key_audit: audits.SOURCE_KEY_AUDIT_SQL,
    audits.version_conflicts: audits.VERSION_CONFLICTS_SQL,
    audits.extract_reconciliation: audits.EXTRACT_RECONCILIATION_SQL,
    audits.snapshot_sources: audits.SNAPSHOT_MANIFEST_SQL,
    clusters.assign_clusters: clusters.ASSIGN_CLUSTERS_SQL,
    clusters.update_centres: clusters.CENTRE_DRIFT_SQL,
    clusters.fit_kmedians: clusters.FIT_KMEDIANS_SQL,
    clusters.fit_kmedians_by_brand: clusters.FIT_KMEDIANS_BY_BRAND_SQL,
    clusters.kmeans_baseline: clusters.KMEANS_BASELINE_SQL,
    clusters.segment_personas: clusters.SEGMENT_PERSONAS_SQL,
    economics.campaign_roi: economics.CAMPAIGN_ROI_SQL,
    economics.roi_by_cluster: economics.ROI_BY_CLUSTER_SQL,
    economics.roi_sensitivity: economics.ROI_SENSITIVITY_SQL,
    economics.observed_conversion_rates: economics.OBSERVED_CONVERSION_RATES_SQL,
    economics.measured_campaign_lift: economics.MEASURED_LIFT_SQL,
    economics.realised_mailing_roi: economics.REALISED_ROI_SQL,
    economics.bonus_size_returns: economics.BONUS_SIZE_RETURNS_SQL,
    extraction.weekly_kpi_extract: extraction.WEEKLY_KPI_SQL,
    extraction.latest_game_rtp: extraction.LATEST_GAME_RTP_SQL,
    extraction.latest_profile: extraction.LATEST_PROFILE_SQL,
    extraction.top_category: extraction.TOP_CATEGORY_SQL,
    extraction.unambiguous_nicknames: extraction.UNAMBIGUOUS_NICKNAMES_SQL,
    extraction.linked_player_groups: extraction.LINKED_PLAYER_GROUPS_SQL,
    extraction.weekly_user_theo: extraction.WEEKLY_USER_THEO_SQL,
    extraction.provider_audiences: extraction.PROVIDER_AUDIENCES_SQL,
    extraction.lapsed_users: extraction.LAPSED_USERS_SQL,
    offers.publish_cohort: offers.PUBLISHED_COHORT_SQL,
    offers.assign_offers: offers.ASSIGN_OFFERS_SQL,
    offers.cluster_summary: offers.CLUSTER_SUMMARY_SQL,
    offers.offer_policy_comparison: offers.OFFER_POLICY_COMPARISON_SQL,
    offers.budgeted_audience: offers.BUDGETED_AUDIENCE_SQL,
    reports.kpi_rollup: reports.KPI_ROLLUP_SQL,
    reports.game_hold_report: reports.GAME_HOLD_SQL,
    reports.theo_at_historic_rtp: reports.THEO_AT_HISTORIC_RTP_SQL,
    reports.top_users_per_site: reports.TOP_USERS_PER_SITE_SQL,
    reports.theo_concentration: reports.THEO_CONCENTRATION_SQL,
    reports.weekly_retention: reports.WEEKLY_RETENTION_SQL,
    segmentation.user_features: segmentation.USER_FEATURES_SQL,
    segmentation.segment_migration: segmentation.SEGMENT_MIGRATION_SQL,
    streams.stream_weekly_theo: extraction.WEEKLY_USER_THEO_SQL,
    streams.stream_consent_state: streams.CONSENT_STATE_SQL,
    streams.stream_eligible_players: streams.CONTACT_LIST_SQL,
    streams.stream_shared_nicknames: streams.SHARED_NICKNAMES_SQL,
    streams.stream_restricted_play: streams.RESTRICTED_PLAY_SQL,
    streams.stream_daily_site_totals: streams.DAILY_SITE_TOTALS_SQL,
}

parametrize_queries = pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(spark, request):
    """Compare each selected query with its SQL on one warehouse and return the completed futures.

    On small tables a query mostly waits for Spark's scheduler, so several run concurrently.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected = [
        case["query"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare(query):
        assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir
        )

    settings = MULTI_PARTITION_CONF if request.param == "awkward" else {}
    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in selected}


@parametrize_queries
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


@parametrize_queries
def test_reference_sql_returns_rows_on_edge_case_data(awkward_dir, query):
    assert connect_duckdb(awkward_dir).sql(REFERENCE_SQL_BY_QUERY[query]).fetchall()
