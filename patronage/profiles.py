"""Business rules for purchase filtering, customer scoring and rounding."""

from dataclasses import dataclass
from datetime import date
from enum import Enum

# Customer segments, from highest to lowest value tier.
SEGMENTS = ("Champions", "Loyal", "At-Risk", "Dormant")

# Reference date for recency once the live feed is added to the historical data.
FEED_SNAPSHOT = date(2012, 6, 9)


class Rounding(Enum):
    """Rounding mode for values exactly halfway between two results."""

    HALF_EVEN = "half to even"
    HALF_UP = "half away from zero"


@dataclass(frozen=True)
class Profile:
    """A consistent set of business rules. Use ``dataclasses.replace`` to derive a custom profile.

    Attributes:
        country: Country to filter on, or None to keep every line with a non-null country.
        cancellation_prefix: Invoice number prefix that identifies a cancellation.
        service_codes: Non-product stock codes for postage, fees and manual entries.
        test_marker: Lowercase text in a description that identifies a test entry; None disables the filter.
        keep_null_text: Whether to keep lines with a null invoice number, stock code or description.
        keep_empty_customer: Whether an empty string is a valid customer ID.
        keep_precision: Whether cleaned lines keep their timestamps and full-precision revenue,
            instead of being cast to the narrower types of the stored table.
        snapshot: Reference date for computing recency.
        score_by_threshold: Whether frequency and spend are scored by quartile thresholds, so equal
            values get equal scores. Otherwise frequency is split into equal-sized buckets by rank.
        numeric_id_order: Whether frequency rank ties are broken by numeric rather than lexicographic ID order.
        tier_floors: Minimum total score for each segment except the last.
        rounding: Rounding mode for all rounded values.
        retention_decimals: Decimal places for retention percentages.
        curve_decimals: Decimal places for the retention curve; None leaves the mean unrounded.
        summary_by_revenue: Whether to export the revenue report as the segment summary.
    """

    country: str | None = "United Kingdom"
    cancellation_prefix: str = "C"
    service_codes: tuple[str, ...] = ("M", "BANK CHARGES", "POST", "D", "DOT")
    test_marker: str | None = "test"
    keep_null_text: bool = True
    keep_empty_customer: bool = False
    keep_precision: bool = False
    snapshot: date = date(2011, 12, 10)
    score_by_threshold: bool = False
    numeric_id_order: bool = False
    tier_floors: tuple[int, int, int] = (10, 7, 4)
    rounding: Rounding = Rounding.HALF_EVEN
    retention_decimals: int = 2
    curve_decimals: int | None = 2
    summary_by_revenue: bool = False


# Default profile, used by the scheduled run.
MAIN = Profile()

# SQL semantics: nulls fail every filter, equal values get equal scores, and rounding is half-up.
STRICT = Profile(
    keep_null_text=False,
    score_by_threshold=True,
    rounding=Rounding.HALF_UP,
    curve_decimals=1,
    summary_by_revenue=True,
)

# Exploratory analysis: fewer filters, full timestamps and numeric ID ordering.
EXPLORATORY = Profile(
    service_codes=(),
    test_marker=None,
    keep_empty_customer=True,
    keep_precision=True,
    numeric_id_order=True,
    retention_decimals=1,
    curve_decimals=None,
)
