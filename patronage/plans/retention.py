"""Cohort retention jobs, with customers grouped by the month of their first purchase."""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.dates import format_month
from patronage.operators import cohorts
from patronage.operators.cleaning import clean_lines
from patronage.operators.conversion import convert_worksheets, merge_overlapping_sheets
from patronage.plans import stages
from patronage.plans.common import (
    get_cleaned_lines,
    get_retention_cells,
    get_customer_scores,
)
from patronage.profiles import EXPLORATORY, MAIN, STRICT, Profile
from patronage.schemas import RETENTION_SCHEMA
from patronage.scratch import materialize
from patronage.sources.inputs import read_input
from patronage.sources.workbooks import INVOICE_SHEET, PREVIOUS_SHEET
from patronage.sources.workspace import Target, Workspace


def cohort_retention(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Write the cleaned lines, then the retention rate of each monthly cohort in each subsequent month."""
    workspace = Workspace.at(spark, target)
    lines = workspace.store(
        "cleaned_transactions", get_cleaned_lines(spark, source, profile), profile
    )
    return stages.build_cohorts(workspace, lines, profile)


def strict_cohort_retention(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = STRICT
) -> DataFrame:
    """Write the retention table using the strict rules and half-up rounding."""
    return stages.build_cohorts(
        Workspace.at(spark, target), get_cleaned_lines(spark, source, profile), profile
    )


def lines_with_cohort(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Add the customer's cohort and months since acquisition to each purchase line, for slicing by product."""
    return cohorts.with_cohort_columns(get_cleaned_lines(spark, source, profile))


def customer_cohorts(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Return each customer's cohort: the month of their first purchase with a non-null date."""
    cohort_assignments = cohorts.assign_customer_cohorts(
        get_cleaned_lines(spark, source, profile)
    )
    return cohort_assignments.withColumn("cohort_month", format_month("cohort_month"))


def customer_active_months(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Return one row per customer and active month, with the cohort. Retention is aggregated from these rows."""
    customer_months = cohorts.build_customer_months(
        get_cleaned_lines(spark, source, profile)
    )
    return customer_months.withColumns(
        {name: format_month(name) for name in ("active_month", "cohort_month")}
    )


def cohort_count_matrix(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Pivot active customer counts by cohort and month index, write the full matrix and return its first year."""
    cells = materialize(get_retention_cells(spark, source, profile))
    stages.report(
        Workspace.at(spark, target),
        {"cohort_count_matrix": cohorts.pivot_cohorts(cells, "customer_count")},
    )
    return cohorts.pivot_cohorts(cells, "customer_count", cohorts.FIRST_YEAR_INDEXES)


def notebook_retention_matrix(
    spark: SparkSession,
    source: str,
    target: Target = None,
    profile: Profile = EXPLORATORY,
) -> DataFrame:
    """Write the full retention heatmap using the exploratory rules and return its first year."""
    cells = materialize(get_retention_cells(spark, source, profile))
    stages.report(
        Workspace.at(spark, target), {"retention_matrix": cohorts.build_heatmap(cells)}
    )
    return cohorts.pivot_cohorts(cells, "retention_pct", cohorts.FIRST_YEAR_INDEXES)


def retention_curve(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute the unweighted mean, minimum and maximum retention across cohorts per month index."""
    return cohorts.build_retention_curve(
        get_retention_cells(spark, source, profile), profile
    )


def notebook_retention_curve(
    spark: SparkSession, source: str, profile: Profile = EXPLORATORY
) -> DataFrame:
    """Compute the retention curve using the exploratory rules: the unrounded mean of each heatmap column."""
    return retention_curve(spark, source, profile)


def retention_first_year(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute mean retention for the first thirteen month indexes, rounded to one decimal place."""
    return cohorts.first_year_mean_retention(
        get_retention_cells(spark, source, profile)
    )


def retention_by_index(
    spark: SparkSession, source: str, profile: Profile = STRICT
) -> DataFrame:
    """Compute mean retention and the number of contributing cohorts per month index, using the strict rules."""
    return cohorts.mean_retention_by_index(get_retention_cells(spark, source, profile))


def first_month_drop(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Return one row with the drop in mean retention from month 0 to month 1 and the retention table's dimensions."""
    return cohorts.first_month_drop(
        get_retention_cells(spark, source, profile), profile
    )


def cohort_revenue(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute each cohort's monthly revenue, cumulative revenue and cumulative revenue per acquired customer."""
    return cohorts.compute_retention_with_revenue(
        get_cleaned_lines(spark, source, profile), profile
    ).select(
        *cohorts.CELL_KEYS,
        "cohort_size",
        "revenue",
        "cumulative_revenue",
        "cumulative_per_customer"
    )


def retention_by_segment(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute cohort retention by current customer segment."""
    scores = get_customer_scores(spark, source, profile)
    return cohorts.compute_retention_by_segment(
        get_cleaned_lines(spark, source, profile), scores, profile
    )


def second_purchase_effect(
    spark: SparkSession, source: str, profile: Profile = MAIN, within_days: int = 30
) -> DataFrame:
    """Compare retention of customers with and without a repeat purchase 1 to ``within_days`` days after their first."""
    return cohorts.early_repeat_retention(
        get_cleaned_lines(spark, source, profile), within_days, profile
    )


def two_year_retention(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Write both years' sheets to one table, deduplicating their overlap, and return its retention and revenue."""
    sheets = [PREVIOUS_SHEET, INVOICE_SHEET]
    converted = convert_worksheets(
        read_input(spark, source, "worksheet_rows"), sheets, origin=["sheet_name"]
    )
    merged_lines = merge_overlapping_sheets(converted.accepted, sheets)
    stored_lines = Workspace.at(spark, target).folders.replace(
        "two_year_transactions", merged_lines
    )
    return cohorts.compute_retention_with_revenue(
        clean_lines(stored_lines, profile), profile
    ).select(*RETENTION_SCHEMA.names, "revenue")
