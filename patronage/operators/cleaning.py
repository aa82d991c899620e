"""Cleaning rules that filter invoice lines to valid purchases. One filter and one projection; no shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.profiles import MAIN, Profile
from patronage.schemas import CLEANED_LINES_SCHEMA, LINE_REVENUE

KEPT = "kept"


def is_cancellation(profile: Profile = MAIN) -> Column:
    """Return whether the line belongs to a cancelled invoice, or null if the invoice number is null."""
    return F.col("invoice_no").startswith(profile.cancellation_prefix)


def line_value() -> Column:
    """Return quantity times unit price, without rounding."""
    return F.col("quantity") * F.col("unit_price")


def cleaning_rules(profile: Profile = MAIN) -> dict[str, Column]:
    """Return the predicates a purchase line must satisfy, keyed by rule name in reporting order.

    A null result fails the rule. Rules that allow nulls use ``IS NULL OR``, which can be pushed down to Parquet.
    """

    def apply_null_policy(column: str, predicate: Column) -> Column:
        return (
            F.col(column).isNull() | predicate if profile.keep_null_text else predicate
        )

    customer = F.col("customer_id")
    country = F.col("country")
    rules = {
        "cancellation": apply_null_policy("invoice_no", ~is_cancellation(profile)),
        "customer": (
            customer.isNotNull() if profile.keep_empty_customer else customer != ""
        ),
        "amounts": (F.col("quantity") > 0) & (F.col("unit_price") > 0),
        "country": (
            country.isNotNull()
            if profile.country is None
            else country == profile.country
        ),
    }
    if profile.service_codes:
        rules["stock_code"] = apply_null_policy(
            "stock_code", ~F.col("stock_code").isin(*profile.service_codes)
        )
    if profile.test_marker:
        rules["description"] = apply_null_policy(
            "description", ~F.lower("description").contains(profile.test_marker)
        )
    return rules


def all_of(predicates: Iterable[Column]) -> Column:
    """Combine the predicates with AND."""
    return reduce(and_, predicates)


def cleaning_outcome(profile: Profile = MAIN) -> Column:
    """Return the name of the first rule that the line fails, or ``kept`` if it passes them all."""
    failures = [
        F.when(~rule.eqNullSafe(True), name)
        for name, rule in cleaning_rules(profile).items()
    ]
    return F.coalesce(*failures, F.lit(KEPT))


def clean_lines(raw_lines: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Filter a batch or stream to valid purchase lines and add ``line_revenue``. Other columns pass through.

    Duplicates are kept, and a cancellation does not remove the original purchase. Revenue that
    overflows the stored column type fails the job, whether or not the session is in ANSI mode.
    """
    valid_lines = raw_lines.filter(all_of(cleaning_rules(profile).values()))
    if profile.keep_precision:
        return valid_lines.withColumn("line_revenue", line_value())
    overflow_error = F.raise_error(
        F.format_string("line_revenue out of range on invoice %s", "invoice_no")
    )
    revenue = F.coalesce(line_value().try_cast(LINE_REVENUE), overflow_error)
    return valid_lines.withColumns(
        {"invoice_date": F.to_date("invoice_date"), "line_revenue": revenue}
    )


def clean_feed(
    feed: DataFrame,
    profile: Profile = MAIN,
    columns: Sequence[str] = CLEANED_LINES_SCHEMA.names,
) -> DataFrame:
    """Clean and deduplicate the point-of-sale feed, returning ``line_id`` and the given columns."""
    # Redelivered lines are identical in every column. distinct() uses hash aggregation, whereas deduplicating
    # by id would require a sort.
    return clean_lines(feed, profile).select("line_id", *columns).distinct()


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null invoice date."""
    return lines.filter(F.col("invoice_date").isNotNull())
