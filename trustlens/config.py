"""Tunable constants of the review-reliability model, in one frozen object.

Every threshold, weight and default used by the cleaning, feature and scoring
jobs lives here so a team can change the model in one place and pass the
object explicitly (``Settings(as_of=...)``) instead of editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone


def _default_aliases() -> dict[str, str]:
    # Built-in whole-value brand aliases applied after title-casing.
    return {"Loreal Paris": "L'Oreal", "LOREAL": "L'Oreal"}


@dataclass(frozen=True)
class Settings:
    # Reference instant for ages and recency; the data's cut-off date by default.
    as_of: datetime = datetime(2023, 10, 1, tzinfo=timezone.utc)
    # Epoch unit of raw review times ("ms" or "s").
    timestamp_unit: str = "ms"

    # Catalogue titles.
    unknown_title: str = "Unknown Product"
    title_max_chars: int = 50
    title_keep_chars: int = 47
    title_ellipsis: str = "..."

    # Brands.
    unknown_brand: str = "Unknown Brand"
    brand_aliases: dict[str, str] = field(default_factory=_default_aliases)

    # Vote cap and outliers.
    helpful_cap_quantile: float = 0.99
    zscore_threshold: float = 3.0
    iqr_multiplier: float = 1.5

    # Recency.
    recent_days: int = 90
    velocity_days: float = 30.0

    # Confidence score terms.
    helpful_bonus_weight: float = 0.1
    verified_bonus_weight: float = 0.2
    diversity_min_users: int = 10
    diversity_reward: float = 0.5
    verified_ratio_min: float = 0.7
    verified_reward: float = 0.5
    longevity_min_days: int = 365
    longevity_reward: float = 0.5
    low_volume_reviews: int = 5
    low_volume_penalty: float = 1.0
    repeat_penalty_weight: float = 2.0
    burst_recent_ratio: float = 0.8
    burst_velocity: float = 10.0
    burst_penalty: float = 0.5
    outlier_penalty: float = 0.5
    score_min: float = 0.0
    score_max: float = 5.0

    # Reliability gates.
    single_review_factor: float = 0.25
    min_unique_users: int = 3

    # Moment guards (numpy.allclose defaults).
    constant_atol: float = 1e-8
    constant_rtol: float = 1e-5

    def with_(self, **changes) -> "Settings":
        """Copy with some fields changed."""
        return replace(self, **changes)


DEFAULT = Settings()
