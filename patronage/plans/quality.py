"""Jobs that clean the raw lines and profile the data before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import profiling
from patronage.operators.quantiles import describe_columns
from patronage.plans import stages
from patronage.plans.common import get_cleaned_lines, get_raw_lines
from patronage.profiles import MAIN, STRICT, Profile
from patronage.sources.workspace import Target, Workspace


def clean_transactions(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Write the purchase lines of identified domestic customers, with line revenue, to the cleaned table."""
    return stages.clean(
        Workspace.at(spark, target), get_raw_lines(spark, source), profile
    )


def strict_clean_transactions(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = STRICT
) -> DataFrame:
    """Write and validate the cleaned table using the strict rules, which also drop rows with null text fields."""
    return stages.clean_and_validate(
        Workspace.at(spark, target), get_raw_lines(spark, source), profile
    )


def raw_overview(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Summarize the raw table in one row: shape, date range, and counts of countries, customers and cancelled lines."""
    return profiling.raw_overview(get_raw_lines(spark, source), profile)


def missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls per raw column, omitting columns with none. Empty strings do not count as missing."""
    return profiling.missing_values(get_raw_lines(spark, source))


def describe_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of raw quantities and prices."""
    statistics = describe_columns(
        get_raw_lines(spark, source), ["quantity", "unit_price"]
    )
    return statistics.withColumnRenamed("metric", "column_name")


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Sum positive line revenue by calendar month, before cleaning."""
    return profiling.aggregate_monthly_revenue(
        profiling.filter_positive_revenue_lines(get_raw_lines(spark, source))
    )


def cleaning_funnel(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Count the lines dropped by each cleaning rule, and the lines and customers remaining after it."""
    return profiling.build_cleaning_funnel(get_raw_lines(spark, source), profile)


def quality_checks(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Count rows, null customer ids and non-positive quantities and prices in the raw and cleaned lines."""
    tables = {
        "raw_transactions": get_raw_lines(spark, source),
        "cleaned_transactions": get_cleaned_lines(spark, source, profile),
    }
    return profiling.count_rule_violations(tables)


def cleaned_overview(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Summarize the cleaned lines in one row: date range, exact distinct customer and invoice counts, and revenue."""
    return profiling.cleaned_overview(get_cleaned_lines(spark, source, profile))


def repeated_line_audit(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Return the duplicate lines that remain after cleaning and the amount by which each inflates revenue."""
    return profiling.find_duplicate_lines(get_cleaned_lines(spark, source, profile))


def net_spend(spark: SparkSession, source: str, profile: Profile = MAIN) -> DataFrame:
    """Compute each customer's spend net of cancellations, which the RFM scores do not subtract."""
    return profiling.compute_net_spend(get_raw_lines(spark, source), profile)
