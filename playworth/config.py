"""Business configuration for a campaign, passed to every job as arguments."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Fallback return-to-player (RTP) rate for games with no rate on record.
DEFAULT_RTP = Decimal("0.96")


@dataclass(frozen=True)
class ContactRules:
    """Eligibility rules for contacting players.

    By default, each player's latest record is used regardless of brand, so a newer record under
    another brand masks a self-exclusion. ``strict`` evaluates records per brand and excludes a
    player who is restricted under any brand.
    """

    channel: str = "Email"
    product: str = "Casino"
    active_status: str = "ACTIVE"
    strict: bool = False


@dataclass(frozen=True)
class PlayScope:
    """Filters that select the gameplay data for a campaign.

    Weekly KPIs cover gameplay since ``kpi_start`` for the given ``sites`` and ``provider``.
    Profiles, favourite categories and shared nicknames use a longer lookback, to ``history_start``.
    """

    history_start: date
    kpi_start: date
    sites: tuple[str, ...]
    provider: str
    default_rtp: Decimal = DEFAULT_RTP

    def __post_init__(self) -> None:
        if self.history_start > self.kpi_start:
            raise ValueError("history_start must not be later than kpi_start")
        if not 0 <= self.default_rtp <= 1:
            raise ValueError("default_rtp is a share between 0 and 1")
        if not self.sites:
            raise ValueError("a campaign needs at least one site")


@dataclass(frozen=True)
class OfferPolicy:
    """Bonus sizing: ``rate`` times weekly theoretical win, rounded up to a multiple of ``step``."""

    rate: float = 0.10
    step: int = 10

    def __post_init__(self) -> None:
        if self.step <= 0:
            raise ValueError("step must be positive")


@dataclass(frozen=True)
class Segmentation:
    """The targeting threshold, clustering parameters and offer policy for user segmentation.

    If ``clusters`` is not set, k is chosen by the elbow method, up to ``max_clusters``.
    """

    min_weekly_theo: float = 10.0
    max_clusters: int = 15
    max_iterations: int = 100
    seed: int = 100
    offer: OfferPolicy = OfferPolicy()
    clusters: int | None = None

    def __post_init__(self) -> None:
        if self.min_weekly_theo <= -1:
            raise ValueError(
                "min_weekly_theo must exceed -1, as value is clustered on a log scale"
            )
        if self.max_clusters < 1 or self.max_iterations < 1:
            raise ValueError("max_clusters and max_iterations must be at least 1")
        if self.clusters is not None and self.clusters < 1:
            raise ValueError("clusters must be at least 1")


@dataclass(frozen=True)
class Assumptions:
    """Assumptions about how users respond to a bonus.

    ``cash_conversion`` is the fraction of a redeemed bonus that is paid out: half of the redeemers
    win, and they cash out 110% of the bonus. ``lift_days`` is the extra days played per redeemer.
    """

    redemption_rate: float = 0.30
    cash_conversion: float = 0.55
    lift_days: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.redemption_rate <= 1:
            raise ValueError("redemption_rate is a share between 0 and 1")


@dataclass(frozen=True)
class Campaign:
    """End-to-end configuration for one campaign, from raw tables to the ROI report."""

    label: str
    scope: PlayScope
    rules: ContactRules = ContactRules()
    segmentation: Segmentation = Segmentation()
    assumptions: Assumptions = Assumptions()
