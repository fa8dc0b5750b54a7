"""Plan bonus campaigns for casino players on Spark.

The library uses raw gameplay and account histories to determine contact eligibility, compute each
user's weekly value, build behavioural segments, assign a bonus to each segment and project the
campaign's cost and return.
"""

from playworth.config import (
    Assumptions,
    Campaign,
    ContactRules,
    OfferPolicy,
    PlayScope,
    Segmentation,
)
from playworth.plans.campaign import plan_campaign
from playworth.plans.extract import run_extraction
from playworth.plans.project import run_projection
from playworth.plans.segment import run_segmentation
from playworth.sources.warehouse import Warehouse

__version__ = "0.1.0"

__all__ = [
    "Assumptions",
    "Campaign",
    "ContactRules",
    "OfferPolicy",
    "PlayScope",
    "Segmentation",
    "Warehouse",
    "plan_campaign",
    "run_extraction",
    "run_projection",
    "run_segmentation",
]
