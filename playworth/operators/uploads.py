"""Parse user lists exported from spreadsheets, which round numbers and add thousands separators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.config import OfferPolicy
from playworth.functions.money import offer_amount
from playworth.functions.nulls import all_not_null
from playworth.functions.numbers import deterministic_sum
from playworth.functions.text import (
    empty_to_null,
    parse_number,
    strip_thousands_separators,
)
from playworth.operators.joins import join_dimension
from playworth.operators.offers import DAYS_COL, THEO_COL
from playworth.sources.schemas import Schema

RAW_UPLOAD_SCHEMA: Schema = {
    "row_no": "bigint",
    "ggpass_id": "string",
    "cluster": "int",
    THEO_COL: "string",
    DAYS_COL: "string",
}


def validate_and_price_upload(
    raw_upload: DataFrame, policy: OfferPolicy = OfferPolicy()
) -> DataFrame:
    """Parse each row and add its cluster's ``cb_amount``, its ``outcome`` and its raw ``cells``.

    A row is ``unreadable`` if an average is non-empty and not numeric; such values are never
    coerced to 0. It is ``incomplete`` if the user id, cluster or an average is missing, and
    ``loaded`` otherwise. Only loaded rows contribute to the bonus calculation and receive a bonus.
    """
    theo, days = (
        parse_number(strip_thousands_separators(F.col(name)))
        for name in (THEO_COL, DAYS_COL)
    )
    is_malformed = ((F.trim(THEO_COL) != "") & theo.isNull()) | (
        (F.trim(DAYS_COL) != "") & days.isNull()
    )
    is_complete = all_not_null("ggpass_id", "cluster", THEO_COL, DAYS_COL)
    parsed = raw_upload.select(
        "row_no",
        empty_to_null(F.col("ggpass_id")).alias("ggpass_id"),
        "cluster",
        theo.alias(THEO_COL),
        days.alias(DAYS_COL),
        F.when(is_malformed, "unreadable").otherwise("incomplete").alias("fault"),
        F.struct(*raw_upload.columns).alias("cells"),
    )
    # Sum as decimals so that floating-point error cannot push a mean of exactly 100 above 100.
    theo_decimal = F.col(THEO_COL).try_cast("decimal(28,10)")
    overflow_sum = deterministic_sum(
        F.when(theo_decimal.isNull(), F.col(THEO_COL)).otherwise(0.0)
    )
    mean = (F.coalesce(F.sum(theo_decimal), F.lit(0)) + overflow_sum) / F.count("*")
    bonuses = (
        parsed.where(is_complete)
        .groupBy("cluster")
        .agg(offer_amount(mean, policy).alias("bonus"))
    )
    return join_dimension(parsed, bonuses, ["cluster"]).select(
        *RAW_UPLOAD_SCHEMA,
        F.when(is_complete, F.col("bonus")).alias("cb_amount"),
        F.when(is_complete, "loaded").otherwise(F.col("fault")).alias("outcome"),
        "cells",
    )
