"""Business rules as parameters.

Every analysis takes its thresholds, labels and rates from one of these frozen
dataclasses, so a team can change a pay plan or a visit target without touching
the query code. The defaults are the rules the field-sales reports have always used.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TierRules:
    """Equal-count value tiers, highest revenue first."""

    # Labels of tile 1, 2 and 3; any tile past the last label takes the last one.
    labels: tuple[str, ...] = (
        "Tier 1 - High Value",
        "Tier 2 - Medium Value",
        "Tier 3 - Low Value",
    )

    @property
    def tiles(self) -> int:
        return len(self.labels)

    @property
    def top_label(self) -> str:
        return self.labels[0]


@dataclass(frozen=True)
class CallPlanRules:
    """Yearly visit targets per tier and the over-call tolerance."""

    # Recommended visits a year for Tier 1, 2 and 3.
    per_tier: tuple[int, ...] = (12, 6, 3)
    # Calls above tolerance x target are over-calls; the test is strict.
    tolerance: float = 1.3
    under_label: str = "UNDER-CALLED - Increase Visits"
    over_label: str = "OVER-CALLED - Reallocate Time"
    on_label: str = "ON TARGET"
    # Text that marks an under-call in the action column.
    under_marker: str = "UNDER-CALLED"


@dataclass(frozen=True)
class PayPlan:
    """Four-band incentive plan on rounded attainment (percent of target)."""

    threshold_pct: float = 80.0
    target_pct: float = 100.0
    accelerator_pct: float = 120.0
    threshold_rate: float = 0.05
    target_rate: float = 0.10
    accelerator_rate: float = 0.15
    # Band names, lowest band first.
    below_label: str = "Below Threshold - No Payout"
    threshold_label: str = "Threshold Met"
    target_label: str = "Target Achieved"
    accelerator_label: str = "Accelerator Tier"


@dataclass(frozen=True)
class ScoreWeights:
    """Prescribing-potential score: volume share, affiliation and experience."""

    volume: float = 50.0
    affiliation: float = 15.0
    experience: float = 20.0
    # Years in practice that earn the full experience weight.
    experience_years: float = 35.0
    low: float = 0.0
    high: float = 100.0


@dataclass(frozen=True)
class ActivityRules:
    """Expected calls and prescription baseline from the potential score."""

    base_calls: float = 2.0
    score_per_call: float = 20.0
    rx_per_score_point: float = 1.5
    rx_per_call: float = 3.0
    months: float = 12.0


@dataclass(frozen=True)
class FeedRules:
    """Freshness rule for the call feed."""

    lateness_days: int = 7


DEFAULT_TIERS = TierRules()
DEFAULT_CALL_PLAN = CallPlanRules()
DEFAULT_PAY_PLAN = PayPlan()
DEFAULT_WEIGHTS = ScoreWeights()
DEFAULT_ACTIVITY = ActivityRules()
DEFAULT_FEED_RULES = FeedRules()
