"""Track spend per mailing from separate streams of sends and claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.config import Assumptions
from playworth.functions.numbers import ratio_or_null
from playworth.operators.experiments import was_sent
from playworth.operators.joins import union_by_name
from playworth.sources.keyed_table import KeyedTable
from playworth.sources.running_totals import RunningTotals
from playworth.sources.scratch import materialise
from playworth.streaming.job import Flow, StreamJob

_CASH_TOTAL_TYPE = "decimal(22,2)"


def build_mailing_spend_job(
    sends: DataFrame,
    claims: DataFrame,
    folder: str,
    assumptions: Assumptions = Assumptions(),
) -> StreamJob:
    """Build a job that maintains offers, claims, cash paid and projected cost per mailing.

    Each offer's merged state is persisted, so a claim matches its send however late that arrives.
    Each batch retracts its offers' previous contributions to the totals and adds the updated ones.
    """
    events = union_by_name([sends.withColumn("has_send", F.lit(True)), claims])
    offers_table = KeyedTable(
        sends.sparkSession, f"{folder}/offers", events.schema, ["offer_id"]
    )
    mailing_totals = RunningTotals(
        _compute_spend_deltas(offers_table.read(), 1),
        f"{folder}/mailings",
        ["send_date"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing = materialise(offers_table.matching(batch.select("offer_id")))
        merge_exprs = [
            F.max(name).alias(name) for name in batch.drop("offer_id").columns
        ]
        merged = materialise(
            union_by_name([existing, batch]).groupBy("offer_id").agg(*merge_exprs)
        )
        # Write totals first: a replay can skip applied totals but can't recover overwritten offers.
        mailing_totals.add(
            union_by_name(
                [_compute_spend_deltas(merged, 1), _compute_spend_deltas(existing, -1)]
            ),
            batch_id,
        )
        offers_table.upsert(merged)

    def build_report() -> DataFrame:
        projected_cost = (
            F.col("bonus_offered")
            * assumptions.redemption_rate
            * assumptions.cash_conversion
        )
        budget_used = ratio_or_null(F.col("cash_paid"), projected_cost)
        return mailing_totals.read().withColumns(
            {"projected_cost": projected_cost, "budget_used": budget_used}
        )

    return StreamJob(folder, [Flow("offers", events, process_batch)], build_report)


def _compute_spend_deltas(offers: DataFrame, sign: int) -> DataFrame:
    """Aggregate sent offers into deltas per mailing. Use ``sign=-1`` to retract them."""
    is_claimed = F.isnotnull("redeemed_at")

    def signed_sum(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)) * sign

    return (
        offers.where(F.col("has_send") & was_sent())
        .groupBy(F.col("sent_at").cast("date").alias("send_date"))
        .agg(
            signed_sum(F.lit(1)).alias("offers"),
            signed_sum(is_claimed.cast("int")).alias("claims"),
            signed_sum((is_claimed & F.isnull("cash_paid")).cast("int")).alias(
                "unsettled_claims"
            ),
            signed_sum(F.col("cb_amount")).alias("bonus_offered"),
            signed_sum(F.when(is_claimed, F.col("cash_paid")))
            .cast(_CASH_TOTAL_TYPE)
            .alias("cash_paid"),
        )
    )
