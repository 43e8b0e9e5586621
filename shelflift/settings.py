"""Business rule configuration for a warehouse build."""

from dataclasses import dataclass

BASELINE_METHODS = (
    "prior_8_weeks",
    "prior_12_weeks",
    "same_period_last_year",
    "manual_override",
)


@dataclass(frozen=True)
class Settings:
    """Configurable business rules. Changing any of them affects reported numbers.

    Attributes:
        baseline_method: The preferred baseline when a retailer and product have several.
        attribution_window: The single attribution window used to aggregate spend and return.
        suspect_retailers: Accounts to flag as possible duplicates. They are never merged.
        monday_ad_weeks: Aggregate advertising by Monday-to-Sunday weeks, like sales. By default an
            advertising week runs from the Tuesday after its label to the next Monday.
        drop_repeated_performance: Drop all rows with a duplicated performance id. By default the
            earliest loaded row is kept.
        one_promo_per_week: Join only the earliest promotion that covers a sales week. By
            default the sales row is repeated for each matching promotion.
        apply_unreviewed_events: Use event mappings that have not been approved yet.
        calendar_start: First day of the date dimension.
        calendar_end: Last day of the date dimension.
    """

    baseline_method: str = "prior_8_weeks"
    attribution_window: str = "7d_click"
    suspect_retailers: tuple[str, ...] = ("R006",)
    monday_ad_weeks: bool = False
    drop_repeated_performance: bool = False
    one_promo_per_week: bool = False
    apply_unreviewed_events: bool = True
    calendar_start: str = "2021-01-01"
    calendar_end: str = "2024-12-31"
