"""Build the weekly KPI extract: stakes and value per week for each user eligible for contact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.config import ContactRules, PlayScope
from playworth.functions.dates import week_start
from playworth.functions.money import sum_money_columns
from playworth.functions.nulls import all_not_null
from playworth.functions.text import strip_id_hyphens
from playworth.operators import identity, play
from playworth.operators.eligibility import ACCOUNT_TABLES, Tables, eligible_players
from playworth.operators.joins import join_dimension
from playworth.sources.schemas import WEEKLY_COLUMNS
from playworth.sources.scratch import materialise

EXTRACT_TABLES = (*ACCOUNT_TABLES, "game_rtp", "gameplay")

_ATTRIBUTES = ("nickname", "brand_id", "site_id", "top_category")

# A user with several players can have several rows in a week.
WEEKLY_KEY = ("game_week", "ggpass_id", *_ATTRIBUTES)

# Grains at which gameplay can be pre-aggregated without losing detail that the extract needs.
HISTORY_KEY = ("gp_id", "ggpass_id", "nickname", "brand_id", "site_id", "category_id")
GAME_WEEK_KEY = ("game_week", "gp_id", "ggpass_id", "nickname", "game_type")


def weekly_kpi(
    tables: Tables, scope: PlayScope, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Compute weekly stakes, revenue, theoretical win and days played within the campaign scope.

    A gameplay row is included if its player is eligible for contact and its nickname is not shared
    with another player. It is attributed to the player's latest profile, even if that profile's
    site is out of scope. Weeks without a positive stake net of reversals are excluded.
    """
    provider_gameplay = tables["gameplay"].where(play.has_provider(scope.provider))
    return _build_weekly_rows(provider_gameplay, tables, scope, rules, split_by=[])


def build_weekly_kpi_by_provider(
    tables: Tables, scope: PlayScope, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Compute :func:`weekly_kpi` for every ``provider`` at once, ignoring ``scope.provider``."""
    gameplay = tables["gameplay"].withColumnRenamed("general_game_type", "provider")
    return _build_weekly_rows(
        gameplay.where(all_not_null("provider")), tables, scope, rules, ["provider"]
    )


def get_eligible_nicknames(
    gameplay: DataFrame, eligible: DataFrame, scope: PlayScope
) -> DataFrame:
    """Return eligible players' unambiguous nicknames (``played_as``) with their attributes.

    Gameplay is joined to the result on both player and nickname, which avoids skew from very
    common nicknames such as "Guest".
    """
    profiles = identity.get_latest_profile(gameplay, scope.history_start)
    top_categories = identity.top_category(gameplay, scope.history_start, scope.sites)
    players = eligible.join(profiles, "gp_id", "left").join(
        top_categories, "gp_id", "left"
    )
    nicknames = identity.find_unambiguous_nicknames(gameplay, scope.history_start)
    return join_dimension(
        nicknames.withColumnRenamed("nickname", "played_as"),
        players.select("gp_id", *_ATTRIBUTES),
        ["gp_id"],
        "inner",
    )


def build_attributed_weeks(
    scoped_gameplay: DataFrame,
    game_rtp: DataFrame,
    eligible_nicknames: DataFrame,
    scope: PlayScope,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Build the extract rows from in-scope gameplay, either raw or pre-aggregated.

    The input must already have the ``game_week`` and ``weekdays`` columns.
    """
    gameplay_with_theo = play.with_theo(scoped_gameplay, game_rtp, scope.default_rtp)
    # Aggregate before joining the player dimension to reduce a hot key to one row per week.
    player_weeks = play.aggregate_weekly_totals(
        gameplay_with_theo.withColumnRenamed("nickname", "played_as"),
        [*split_by, "ggpass_id", "gp_id", "played_as"],
    )
    attributed = join_dimension(
        player_weeks, eligible_nicknames, ["gp_id", "played_as"], "inner"
    )
    totals = play.aggregate_weekly_totals(
        attributed, [*split_by, "ggpass_id", *_ATTRIBUTES]
    )
    return (
        play.with_days_played(totals.where(play.has_stake()))
        .withColumn("cid", strip_id_hyphens(F.col("ggpass_id")))
        .select(*split_by, *WEEKLY_COLUMNS)
    )


def preaggregate_history(gameplay: DataFrame, scope: PlayScope) -> DataFrame:
    """Aggregate gameplay to one row per :data:`HISTORY_KEY`.

    The result can replace raw gameplay as the input to :func:`get_eligible_nicknames`.
    """
    return (
        gameplay.where(play.played_since(scope.history_start) & all_not_null("gp_id"))
        .groupBy(*HISTORY_KEY)
        .agg(F.max("aggregated_at").alias("aggregated_at"), F.sum("bet").alias("bet"))
    )


def preaggregate_weeks(gameplay: DataFrame, scope: PlayScope) -> DataFrame:
    """Aggregate in-scope gameplay to one row per :data:`GAME_WEEK_KEY`.

    Theoretical win is computed later, because RTP rates may change.
    """
    in_scope = (
        play.played_since(scope.kpi_start)
        & play.is_on_sites(scope.sites)
        & all_not_null("gp_id")
    )
    return (
        play.with_week(gameplay.where(in_scope & play.has_provider(scope.provider)))
        .groupBy(*GAME_WEEK_KEY)
        .agg(
            *sum_money_columns(gameplay, "bet", "ggr"),
            F.bit_or("weekdays").alias("weekdays"),
        )
    )


def reconcile_extract(
    tables: Tables, scope: PlayScope, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Total rows, players and stakes by ``outcome``: the first filter they fail, or ``kept``."""
    gameplay = tables["gameplay"]
    out_of_scope_reason = (
        F.when(~play.played_since(scope.kpi_start).eqNullSafe(True), "date")
        .when(~play.is_on_sites(scope.sites).eqNullSafe(True), "site")
        .when(~play.has_provider(scope.provider).eqNullSafe(True), "provider")
    )
    # Rows that are already excluded only need to be aggregated at player grain.
    detail_cols = {
        "game_week": week_start("aggregated_at"),
        "ggpass_id": F.col("ggpass_id"),
        "played_as": F.col("nickname"),
    }
    subtotals = (
        gameplay.withColumn("outcome", out_of_scope_reason)
        .withColumns(
            {
                name: F.when(F.isnull("outcome"), value)
                for name, value in detail_cols.items()
            }
        )
        .groupBy("outcome", "gp_id", *detail_cols)
        .agg(F.count("*").alias("row_count"), F.sum("bet").alias("bet"))
    )
    eligible = eligible_players(tables, rules)
    nicknames = get_eligible_nicknames(gameplay, eligible, scope)
    subtotals = join_dimension(
        subtotals, eligible.withColumn("eligible", F.lit(True)), ["gp_id"]
    )
    subtotals = join_dimension(
        subtotals,
        nicknames.withColumn("reachable", F.lit(True)),
        ["gp_id", "played_as"],
    )
    unmatched_reason = F.when(F.isnull("eligible"), "ineligible").when(
        F.isnull("reachable"), "nickname"
    )
    subtotals = materialise(
        subtotals.select(
            F.coalesce("outcome", unmatched_reason).alias("outcome"),
            "gp_id",
            *WEEKLY_KEY,
            "row_count",
            "bet",
        )
    )
    week_outcomes = (
        subtotals.where(F.isnull("outcome"))
        .groupBy(*WEEKLY_KEY)
        .agg(F.when(F.sum("bet") > 0, "kept").otherwise("no_stake").alias("outcome"))
    )
    unclassified = subtotals.where(F.isnull("outcome")).drop("outcome")
    return (
        join_dimension(unclassified, week_outcomes, WEEKLY_KEY, "inner", null_safe=True)
        .unionByName(subtotals.where(F.isnotnull("outcome")))
        .groupBy("outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("gp_id").alias("player_count"),
            *sum_money_columns(gameplay, "bet"),
        )
    )


def _build_weekly_rows(
    provider_gameplay: DataFrame,
    tables: Tables,
    scope: PlayScope,
    rules: ContactRules,
    split_by: Sequence[str],
) -> DataFrame:
    scoped_gameplay = provider_gameplay.where(
        play.played_since(scope.kpi_start) & play.is_on_sites(scope.sites)
    )
    gameplay_with_week = play.with_week(scoped_gameplay)
    nicknames = get_eligible_nicknames(
        tables["gameplay"], eligible_players(tables, rules), scope
    )
    return build_attributed_weeks(
        gameplay_with_week, tables["game_rtp"], nicknames, scope, split_by
    )
