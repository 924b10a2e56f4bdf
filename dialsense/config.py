"""Business parameters of the dialer analytics, as frozen dataclasses.

Every operator takes its parameters from here, so one value (a cut-off date,
a disposition list, a threshold) is written once. The values given
here are defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Disposition codes of the dialer: 2 is a connect (the lead answered and was
# talked to); these seven codes are "hello" outcomes (someone answered).
CONNECT_DISPOSITION = 2
HELLO_DISPOSITIONS = (137, 141, 142, 144, 626, 627, 628)

# Company label given to an agent row with an e-mail, and to one without.
PARTNER_LABEL = "Partner_BPO_1"
UNKNOWN_COMPANY = "UNKNOWN"

# Tier labels for acquisition channels, best first.
TIER_LABELS = (
    "1. TIER 1 (HIGH_PERFORMANCE)",
    "2. TIER 2 (MEDIUM_PERFORMANCE)",
    "3. TIER 3 (LOW_PERFORMANCE)",
    "4. TIER 4 (VERY_LOW_PERFORMANCE)",
)
# Quadrant labels for analysts, best first, and the label of analysts with no
# recent connects.
QUADRANT_LABELS = (
    "1. Q1 (HIGH_PERFORMANCE)",
    "2. Q2 (MEDIUM_PERFORMANCE)",
    "3. Q3 (LOW_PERFORMANCE)",
    "4. Q4 (VERY_LOW_PERFORMANCE)",
)
INACTIVE_LABEL = "Inactive"
NOT_ALLOCATED = "Not_Allocated"


@dataclass(frozen=True)
class FactConfig:
    """Scope of the attempt fact table."""

    attempts_since: dt.date = dt.date(2025, 10, 1)
    funnel_since: dt.date = dt.date(2025, 1, 1)
    connect_disposition: int = CONNECT_DISPOSITION
    hello_dispositions: tuple[int, ...] = HELLO_DISPOSITIONS
    # Funnel steps that carry a lead's context, in order of preference.
    context_steps: tuple[str, ...] = ("prospect", "lead")
    opportunity_prefix: str = "opportunity"
    # Time zone of the operation, for extracts whose times are UTC.
    local_zone: str = "America/Sao_Paulo"
    # Largest lookup table (rows) joined by broadcast; bigger ones shuffle.
    broadcast_rows: int = 2_000_000


@dataclass(frozen=True)
class CurveConfig:
    """Segments, thresholds and fallbacks of the exhaustion curves."""

    since: dt.date = dt.date(2025, 10, 1)
    excluded_products: tuple[str, ...] = ("Manual",)
    # Roll-up segment name -> member products (empty tuple: every product).
    rollups: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("Consolidated_All", ()),
        ("Consolidated_Core", ("Core_Product_A", "Core_Product_B", "Core_Product_C")),
    )
    slow_score: int = 75
    stop_score: int = 50
    # Attempt curve: a step sets the peak rate only with this many leads.
    min_peak_leads: int = 100
    # Age curve: a step sets the peak rate only with this pool percentage.
    min_peak_pool_pct: int = 10
    attempt_fallback: int = 21
    age_fallback: int = 16


@dataclass(frozen=True)
class ScoreConfig:
    """Rolling windows of channel and analyst performance."""

    as_of: dt.date = dt.date(2026, 1, 31)
    long_days: int = 90
    short_days: int = 30


@dataclass(frozen=True)
class ClusterConfig:
    """One-dimensional k-means grouping."""

    k: int = 4
    # Bins of the approximate method and its refinement rounds.
    approx_bins: int = 1024
    approx_refine_rounds: int = 8


# Planned calling: product, analysts, leads, calls per lead, connects per call.
PLANNED_CALLING = (
    ("Core_Product_B", 20, 40086, 11.9, 0.075),
    ("Core_Product_A", 16, 54434, 8.1, 0.089),
    ("Core_Product_C", 7, 7269, 11.1, 0.09),
)
# Dialer queues: name, product, and which of the product's analysts sit there:
# the SSE share of them, the rest, or all.
QUEUES = (
    ("CORE_PRODUCT_B_SSE", "Core_Product_B", "sse"),
    ("CORE_PRODUCT_B_SSI", "Core_Product_B", "rest"),
    ("CORE_PRODUCT_A_SS", "Core_Product_A", "all"),
    ("CORE_PRODUCT_C_SS", "Core_Product_C", "all"),
)


@dataclass(frozen=True)
class Queue:
    """A dialer queue with seats and the value of one connect there."""

    name: str
    rate_product: str
    seats: int
    connects_per_head: float
    uplift: float = 0.0


@dataclass(frozen=True)
class AllocationConfig:
    """Seat allocation parameters."""

    plan: tuple[tuple, ...] = PLANNED_CALLING
    queues: tuple[tuple[str, str, str], ...] = QUEUES
    sse_share: float = 0.55
    sse_uplift: float = 0.0095
    weight_long: float = 0.60
    weight_short: float = 0.40
    penalty: float = 0.85
    eligible_pattern: str = "(?i)Q1|Q2"
    # Product rate name -> (product, rate column prefix).
    rate_products: tuple[tuple[str, str], ...] = (
        ("price", "Core_Product_B"),
        ("indicaai", "Core_Product_A"),
        ("owner", "Core_Product_C"),
    )
    shift_as_of: dt.date = dt.date(2026, 1, 31)


@dataclass(frozen=True)
class PipelineConfig:
    facts: FactConfig = field(default_factory=FactConfig)
    curves: CurveConfig = field(default_factory=CurveConfig)
    scores: ScoreConfig = field(default_factory=ScoreConfig)
    clusters: ClusterConfig = field(default_factory=ClusterConfig)
    allocation: AllocationConfig = field(default_factory=AllocationConfig)


DEFAULT = PipelineConfig()
