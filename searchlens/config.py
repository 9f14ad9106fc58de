"""Build parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class SearchConfig:
    """Parameters of the search builds.

    ``method`` selects exact (``"exact"``) or HyperLogLog++ (``"approx"``)
    counting of distinct search sessions; ``rsd`` is the relative standard
    error of the approximate mode.
    """

    # First day of the live range; older searches come from the archives.
    cutover: date = date(2023, 11, 1)
    # The storefront experience whose searches are kept (exact match).
    experience: str = "main"
    # Raw search types dropped by case-sensitive SQL LIKE.
    excluded_type_patterns: tuple[str, ...] = ("%store_sugg%", "%bounced%", "%addon%")
    # Upper bounds (inclusive) of the head, torso and tail cumulative shares.
    bucket_cuts: tuple[Decimal, Decimal, Decimal] = (Decimal("0.57"), Decimal("0.80"), Decimal("0.90"))
    # Zone in which search-credited checkouts are dated.
    local_zone: str = "America/Los_Angeles"
    # Business lines whose stores do not count as new-vertical stores.
    excluded_lines: tuple[str, ...] = ("Packages", "Cannabis")
    # Conversion label of a completed checkout.
    conversion_label: str = "checkout_success"
    # Product features that credit a checkout to search.
    search_features: tuple[str, ...] = ("Autocomplete", "Core Search", "Cuisine Filter", "Vertical Search")
    # item_score above this is item intent.
    item_cut: float = 0.7
    # Threshold of the rx and vertical intent flags.
    intent_cut: float = 0.005
    method: str = "exact"
    rsd: float = 0.05

    def approx(self) -> "SearchConfig":
        return replace(self, method="approx")

    def exact(self) -> "SearchConfig":
        return replace(self, method="exact")


DEFAULT = SearchConfig()

# Names of the three dashboard tables the daily refresh replaces.
BUCKET_TABLE = "search_vol_bucket_base_new"
USAGE_TABLE = "search_state_usage_rate_new"
DASHBOARD_TABLE = "state_search_dashboard_new"
