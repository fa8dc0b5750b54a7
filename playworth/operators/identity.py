"""Derive player profiles, top categories, nicknames and linked accounts from gameplay."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.functions.money import get_sum_type
from playworth.functions.nulls import all_not_null
from playworth.operators.components import find_connected_components
from playworth.operators.joins import join_dimension
from playworth.operators.play import is_on_sites, played_since
from playworth.operators.versions import get_latest_per_key
from playworth.sources.scratch import materialise

_PROFILE_COLUMNS = ("ggpass_id", "nickname", "brand_id", "site_id")


def get_latest_profile(gameplay: DataFrame, since: date) -> DataFrame:
    """Return the user id, nickname, brand and site from each player's latest gameplay row."""
    # Deduplicate with a hash aggregate first, so that picking the latest sorts far fewer rows.
    profiles = (
        _filter_identified_play(gameplay, since)
        .groupBy("gp_id", *_PROFILE_COLUMNS)
        .agg(F.max("aggregated_at").alias("last_played"))
    )
    return get_latest_per_key(profiles, ["gp_id"], "last_played", _PROFILE_COLUMNS)


def top_category(gameplay: DataFrame, since: date, sites: Sequence[str]) -> DataFrame:
    """Return each player's category with the highest ``total_bet`` on the given sites.

    Null counts as a category of its own. Ties are broken by category name, with nulls last.
    """
    totals = (
        _filter_identified_play(gameplay, since)
        .where(is_on_sites(sites))
        .groupBy("gp_id", F.col("category_id").alias("top_category"))
        .agg(F.sum("bet").cast(get_sum_type(gameplay, "bet")).alias("total_bet"))
    )
    total = F.col("total_bet")
    category = F.col("top_category")
    sort_key = F.struct(total.isNull(), -total, category.isNull(), category, total)
    return (
        totals.groupBy("gp_id")
        .agg(F.min(sort_key).alias("top"))
        .select("gp_id", "top.top_category", "top.total_bet")
    )


def find_unambiguous_nicknames(gameplay: DataFrame, since: date) -> DataFrame:
    """Return the nicknames used by exactly one player, with that player's ``gp_id``."""
    return (
        _filter_identified_play(gameplay, since)
        .where(F.isnotnull("nickname"))
        .groupBy("nickname")
        .agg(F.min("gp_id").alias("gp_id"), F.max("gp_id").alias("highest"))
        .where(F.col("gp_id") == F.col("highest"))
        .drop("highest")
    )


def group_linked_players(gameplay: DataFrame, since: date) -> DataFrame:
    """Group players that are transitively linked by shared user ids or nicknames.

    ``group_id`` is the smallest ``gp_id`` in the group. Null and empty values create no links.
    Each shared value is represented by its smallest ``gp_id`` (``anchor``), and connected
    components run on anchors only. A value shared by millions of players is therefore a single
    node, and no player pairs are generated. Each player then takes the group of their smallest
    anchor (``home``).
    """
    aliases = materialise(
        _filter_identified_play(gameplay, since)
        .select("gp_id", "ggpass_id", "nickname")
        .distinct()
    )
    edges = materialise(_build_alias_edges(aliases))
    min_anchors = edges.groupBy("gp_id").agg(F.min("anchor").alias("home"))
    components = find_connected_components(
        join_dimension(edges, min_anchors, ["gp_id"], "inner").select("anchor", "home")
    )
    anchor_groups = (
        min_anchors.groupBy("home")
        .count()
        .join(components.withColumnRenamed("node", "home"), "home", "left")
        .withColumn("group_id", F.coalesce("root", "home"))
    )
    group_sizes = anchor_groups.groupBy("group_id").agg(
        F.sum("count").alias("group_size")
    )
    groups = join_dimension(
        anchor_groups.select("home", "group_id"), group_sizes, ["group_id"], "inner"
    )
    players = aliases.select("gp_id").distinct()
    return players.join(
        join_dimension(min_anchors, groups, ["home"], "inner"), "gp_id", "left"
    ).select(
        "gp_id",
        F.coalesce("group_id", "gp_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def get_user_player_pairs(gameplay: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of user id and player id in gameplay."""
    return (
        gameplay.where(all_not_null("ggpass_id", "gp_id"))
        .select("ggpass_id", "gp_id")
        .distinct()
    )


def _build_alias_edges(aliases: DataFrame) -> DataFrame:
    """Build an edge from each player to the ``anchor`` of every value shared with another player."""
    alias_values = aliases.unpivot("gp_id", None, "kind", "value").where(
        F.col("value") != ""
    )
    shared_values = (
        alias_values.groupBy("kind", "value")
        .agg(F.min("gp_id").alias("anchor"), F.max("gp_id").alias("last_holder"))
        .where(F.col("anchor") != F.col("last_holder"))
    )
    return (
        join_dimension(alias_values, shared_values, ["kind", "value"], "inner")
        .select("gp_id", "anchor")
        .distinct()
    )


def _filter_identified_play(gameplay: DataFrame, since: date) -> DataFrame:
    return gameplay.where(played_since(since) & F.isnotnull("gp_id"))
