"""Business rules for monetary values: theoretical win, bonus amounts and decimal sum types."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.config import DEFAULT_RTP, OfferPolicy

# Integer digits for sums of stakes, revenue and theoretical win, fixed regardless of how often
# they are re-aggregated. The scale always matches that of the input column.
_INTEGER_DIGITS = {"bet": 23, "ggr": 23, "theo_win": 27}
_MAX_DECIMAL_PRECISION = 38


def rtp_or_default(rtp: Column, default_rtp: Decimal = DEFAULT_RTP) -> Column:
    """Return the game's return to player (RTP), or the default if it is null."""
    return F.coalesce(rtp, F.lit(default_rtp))


def theo_win(bet: Column, rtp: Column, default_rtp: Decimal = DEFAULT_RTP) -> Column:
    """Compute the theoretical win: the stake multiplied by the house edge (1 - RTP)."""
    return bet * (1 - rtp_or_default(rtp, default_rtp))


def get_sum_type(df: DataFrame, column: str) -> str:
    """Return the decimal type for exact sums of the ``bet``, ``ggr`` or ``theo_win`` column."""
    scale = df.schema[column].dataType.scale
    return f"decimal({min(_INTEGER_DIGITS[column] + scale, _MAX_DECIMAL_PRECISION)},{scale})"


def sum_money_columns(df: DataFrame, *columns: str) -> list[Column]:
    """Return exact sums of the given money columns (default: all three), keeping their names."""
    return [
        F.sum(name).cast(get_sum_type(df, name)).alias(name)
        for name in columns or _INTEGER_DIGITS
    ]


def offer_amount(weekly_theo: Column, policy: OfferPolicy = OfferPolicy()) -> Column:
    """Compute the bonus for a weekly theoretical win, rounded up to a multiple of the step."""
    return F.try_multiply(
        F.ceil(weekly_theo * policy.rate / policy.step), F.lit(policy.step)
    )
