"""Data profiling and quality checks for raw and cleaned invoice lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import format_month, month_start
from patronage.functions.rounding import percentage
from patronage.operators.cleaning import (
    all_of,
    cleaning_rules,
    filter_dated_lines,
    is_cancellation,
    line_value,
)
from patronage.operators.joins import union_by_name
from patronage.profiles import MAIN, Profile
from patronage.schemas import MONEY

VIOLATION_COLUMNS = ("null_customers", "bad_quantity", "bad_price")

# Target number of lines per task for duplicate detection.
LINES_PER_TASK = 400_000


def raw_overview(raw_df: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Return one row with the table's shape, date range, and country, customer and cancelled line counts."""
    return raw_df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(raw_df.columns)).alias("column_count"),
        F.min("invoice_date").alias("first_invoice_at"),
        F.max("invoice_date").alias("last_invoice_at"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(is_cancellation(profile)).alias("cancelled_lines"),
    )


def cleaned_overview(lines_df: DataFrame) -> DataFrame:
    """Return one row with the date range, customer and invoice counts, and revenue of the purchase lines."""
    return lines_df.agg(
        F.min("invoice_date").alias("earliest_date"),
        F.max("invoice_date").alias("latest_date"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("invoice_no").alias("unique_invoices"),
        F.sum("line_revenue").cast(MONEY).alias("total_revenue"),
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    null_counts = [F.count_if(F.col(name).isNull()).alias(name) for name in df.columns]
    missing_count = F.col("missing_count")
    return (
        df.agg(F.count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", df.columns, "column_name", "missing_count")
        .filter(missing_count > 0)
        .select(
            "column_name",
            missing_count,
            percentage(missing_count, F.col("_rows"), 2).alias("missing_pct"),
        )
    )


def filter_positive_revenue_lines(raw_df: DataFrame) -> DataFrame:
    """Filter a batch or stream to dated lines with positive revenue, even if quantity and price are both negative."""
    return filter_dated_lines(raw_df).filter(line_value() > 0)


def aggregate_monthly_revenue(lines_df: DataFrame) -> DataFrame:
    """Sum revenue per calendar month for a batch or stream of lines."""
    return (
        lines_df.groupBy(month_start("invoice_date").alias("month"))
        .agg(F.sum(line_value()).cast(MONEY).alias("revenue"))
        .select(format_month("month").alias("invoice_month"), "revenue")
    )


def build_cleaning_funnel(raw_df: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Count lines and customers remaining after each successive cleaning rule, in one scan and one large shuffle."""
    rules = cleaning_rules(profile)
    step_names = ["raw", *rules]
    steps = range(len(step_names))
    failed_steps = [
        F.when(~rule.eqNullSafe(True), step) for step, rule in enumerate(rules.values())
    ]
    has_customer_id = F.col("customer_id").isNotNull()
    totals_df = (
        raw_df.select(
            "customer_id", F.coalesce(*failed_steps, F.lit(len(rules))).alias("passed")
        )
        .groupBy("customer_id")
        .agg(
            *[
                F.count_if(F.col("passed") >= step).alias(f"rows_{step}")
                for step in steps
            ]
        )
        .agg(
            *[
                F.coalesce(F.sum(f"rows_{step}"), F.lit(0)).alias(f"left_{step}")
                for step in steps
            ],
            *[
                F.count_if(has_customer_id & (F.col(f"rows_{step}") > 0)).alias(
                    f"customers_{step}"
                )
                for step in steps
            ],
        )
    )
    row_structs = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(name).alias("rule"),
            F.col(f"left_{step}").alias("rows_left"),
            (F.col(f"left_{max(step - 1, 0)}") - F.col(f"left_{step}")).alias(
                "rows_dropped"
            ),
            F.col(f"customers_{step}").alias("customers_left"),
        )
        for step, name in enumerate(step_names)
    ]
    return totals_df.select(F.inline(F.array(*row_structs)))


def count_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named table with its row count and the violation count for each basic quality rule."""
    count_dfs = [
        lines_df.agg(
            F.lit(name).alias("source"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
            F.count_if(F.col("quantity") <= 0).alias("bad_quantity"),
            F.count_if(F.col("unit_price") <= 0).alias("bad_price"),
        )
        for name, lines_df in tables.items()
    ]
    return union_by_name(count_dfs)


def find_duplicate_lines(
    lines_df: DataFrame, lines_per_task: int = LINES_PER_TASK
) -> DataFrame:
    """Return duplicated purchase lines and the extra revenue their duplicates add.

    Nearly all lines are unique, so map-side aggregation would hold a whole input split in memory without
    shrinking the shuffle. The lines are repartitioned first, with a partition count that scales with the input.
    """
    copies = F.col("copies")
    num_partitions = max(
        lines_df.count() // lines_per_task + 1,
        lines_df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        lines_df.repartition(num_partitions, *lines_df.columns)
        .groupBy(*lines_df.columns)
        .agg(F.count("*").alias("copies"))
        .filter(copies > 1)
        .withColumn("extra_revenue", (F.col("line_revenue") * (copies - 1)).cast(MONEY))
    )


def compute_net_spend(raw_df: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Compute each customer's spend net of cancellations, in one pass and without a join."""
    rules = cleaning_rules(profile)
    is_purchase = rules.pop("cancellation") & rules.pop("amounts")
    is_valid_cancellation = (
        is_cancellation(profile) & (F.col("quantity") < 0) & (F.col("unit_price") > 0)
    )
    return (
        raw_df.filter(all_of(rules.values()) & (is_purchase | is_valid_cancellation))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(is_purchase, line_value()).otherwise(0))
            .cast(MONEY)
            .alias("gross_spend"),
            F.count_if(is_valid_cancellation).alias("cancelled_lines"),
            F.sum(F.when(is_valid_cancellation, -line_value()).otherwise(0))
            .cast(MONEY)
            .alias("cancelled_value"),
        )
        .withColumn(
            "net_spend", (F.col("gross_spend") - F.col("cancelled_value")).cast(MONEY)
        )
    )
