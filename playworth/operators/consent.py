"""Marketing consent: current state, validity periods and daily reach.

Each player has one consent history per product and channel, regardless of brand.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playworth.config import ContactRules
from playworth.functions.nulls import all_not_null
from playworth.operators.ordered import RangePartitionedRows
from playworth.operators.versions import CONSENT, get_latest_per_key

CONSENT_KEY = ("player_id", "product_type", "channel_type")
_PRODUCT_CHANNEL_KEY = ("product_type", "channel_type")


def filter_consent_scope(
    consent: DataFrame, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Keep the versions that exactly match the campaign's channel and product."""
    return consent.where(
        (F.col("channel_type") == rules.channel)
        & (F.col("product_type") == rules.product)
    )


def get_consent_state(consent: DataFrame) -> DataFrame:
    """Return the latest version for each consent key. Supports batch and streaming input.

    Never filter on the consent flag before this step, as that would restore an opt-in that was
    later withdrawn.
    """
    valid_consent = consent.where(all_not_null(*CONSENT_KEY))
    return get_latest_per_key(
        valid_consent, CONSENT_KEY, CONSENT.time, [CONSENT.brand, *CONSENT.values]
    )


def get_latest_consent(
    consent: DataFrame, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Return each player's latest consent for the campaign's channel and product."""
    return get_consent_state(filter_consent_scope(consent, rules)).drop(
        *_PRODUCT_CHANNEL_KEY
    )


def build_consent_periods(consent: DataFrame) -> DataFrame:
    """Build contiguous opt-in and opt-out periods per consent key, treating null as opted out.

    ``valid_to`` is exclusive, and null for the current period. Versions with a null timestamp
    cannot be ordered and are dropped.
    """
    states = _get_opt_in_states(
        consent.withColumn("valid_from", F.col(CONSENT.time)), "valid_from"
    )
    return (
        RangePartitionedRows.of(states, order=["valid_from"], group=CONSENT_KEY)
        .with_previous("opted_in", "was_opted_in")
        .where(~F.equal_null("opted_in", "was_opted_in"))
        .with_next("valid_from", "valid_to")
        .rows.select(*CONSENT_KEY, "valid_from", "valid_to", "opted_in")
    )


def compute_daily_consent_reach(
    consent: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count end-of-day opted-in players, and those gained and lost, per product and channel.

    Only days with a consent change are aggregated; a running sum fills in the remaining dates.
    """
    day_before = start_date - timedelta(days=1)
    day_after = end_date + timedelta(days=1)
    # Clamp out-of-range dates to the day before or the day after the range.
    clamped_date = F.least(
        F.greatest(F.col(CONSENT.time).cast("date"), F.lit(day_before)),
        F.lit(day_after),
    )
    consent_window = Window.partitionBy(*CONSENT_KEY).orderBy("reach_date")
    opted_in = F.col("opted_in").cast("int")
    daily_changes = (
        _get_opt_in_states(consent.withColumn("reach_date", clamped_date), "reach_date")
        .withColumn(
            "change", opted_in - F.lag(opted_in, default=0).over(consent_window)
        )
        .groupBy(*_PRODUCT_CHANNEL_KEY, "reach_date")
        .agg(
            F.count_if(F.col("change") > 0).alias("gained"),
            F.count_if(F.col("change") < 0).alias("lost"),
        )
    )
    date_spine = (
        daily_changes.groupBy(*_PRODUCT_CHANNEL_KEY)
        .agg(
            F.collect_list(F.struct("reach_date", F.struct("gained", "lost"))).alias(
                "changes"
            )
        )
        .select(*_PRODUCT_CHANNEL_KEY, F.map_from_entries("changes").alias("changes"))
        .withColumn(
            "reach_date", F.explode(F.sequence(F.lit(day_before), F.lit(end_date)))
        )
        .withColumn("change", F.try_element_at("changes", F.col("reach_date")))
        .select("reach_date", *_PRODUCT_CHANNEL_KEY, "change.gained", "change.lost")
        .fillna(0)
    )
    cumulative_window = Window.partitionBy(*_PRODUCT_CHANNEL_KEY).orderBy("reach_date")
    reach = F.sum(F.col("gained") - F.col("lost")).over(cumulative_window)
    return date_spine.select(
        "reach_date",
        *_PRODUCT_CHANNEL_KEY,
        reach.alias("opted_in_players"),
        "gained",
        "lost"
    ).where(F.col("reach_date") >= start_date)


def _get_opt_in_states(consent: DataFrame, time_col: str) -> DataFrame:
    """Derive ``opted_in`` from the latest timestamped version per consent key and ``time_col``."""
    latest_consent = F.min(CONSENT.version())["is_marketing_consent"]
    return (
        consent.where(all_not_null(*CONSENT_KEY, CONSENT.time))
        .groupBy(*CONSENT_KEY, time_col)
        .agg(latest_consent.eqNullSafe(True).alias("opted_in"))
    )
