"""Monthly acquisition cohorts and their retention.

Lines are first aggregated to one row per customer and month. Every later group is therefore bounded
by the number of months: a customer has at most one row per month, and a cohort one cell per month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import format_month, month_start, calendar_months_between
from patronage.functions.rounding import (
    percent_type,
    percentage,
    divide_and_round,
    round_decimal,
)
from patronage.operators.cleaning import filter_dated_lines
from patronage.operators.joins import join_lookup_table
from patronage.profiles import MAIN, Profile, Rounding
from patronage.schemas import MONEY, RETENTION_SCHEMA

CELL_KEYS = ("cohort_month", "cohort_index")
FIRST_YEAR_INDEXES = range(13)


def select_activity(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the customer and ``active_month`` (month start date) of every dated line in a batch or stream."""
    return filter_dated_lines(lines).select(
        "customer_id", month_start("invoice_date").alias("active_month"), *extra_columns
    )


def build_customer_months(lines: DataFrame, with_revenue: bool = False) -> DataFrame:
    """Return one row per customer and active month, optionally with that month's ``revenue``.

    ``active_month`` and ``cohort_month`` are month start dates; ``cohort_index`` is their difference in months.
    """
    if with_revenue:
        grouped = select_activity(lines, "line_revenue").groupBy(
            "customer_id", "active_month"
        )
        customer_months = grouped.agg(F.sum("line_revenue").alias("revenue"))
    else:
        customer_months = select_activity(lines).distinct()
    with_cohort = customer_months.withColumn(
        "cohort_month", F.min("active_month").over(Window.partitionBy("customer_id"))
    )
    return with_cohort.withColumn(
        "cohort_index", calendar_months_between("cohort_month", "active_month")
    )


def count_active_customers(
    customer_months: DataFrame, *measures: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count active customers per cohort (as ``yyyy-MM``) and month index, from :func:`build_customer_months`."""
    return (
        customer_months.groupBy(*by, *CELL_KEYS)
        .agg(F.count("*").alias("customer_count"), *measures)
        .withColumn("cohort_month", format_month("cohort_month"))
    )


def with_retention(
    cells: DataFrame, profile: Profile = MAIN, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cohort_size`` (the customer count at index 0) and each cell's ``retention_pct`` relative to it."""
    initial_count = F.when(F.col("cohort_index") == 0, F.col("customer_count"))
    # Cap at the cohort size, which only an approximate count can exceed.
    active_count = F.least("customer_count", "cohort_size")
    retention_pct = percentage(
        active_count, F.col("cohort_size"), profile.retention_decimals, profile.rounding
    )
    with_size = cells.withColumn(
        "cohort_size",
        F.max(initial_count).over(Window.partitionBy(*by, "cohort_month")),
    )
    return with_size.withColumn("retention_pct", retention_pct)


def compute_retention(lines: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Compute the percentage of each cohort that buys in each later month. Months without purchases have no row."""
    return with_retention(
        count_active_customers(build_customer_months(lines)), profile
    ).select(*RETENTION_SCHEMA.names)


def compute_retention_with_revenue(
    lines: DataFrame, profile: Profile = MAIN
) -> DataFrame:
    """Compute retention with each cell's revenue and the cohort's cumulative revenue, in total and per customer."""
    customer_months = build_customer_months(lines, with_revenue=True)
    cells = with_retention(
        count_active_customers(
            customer_months, F.sum("revenue").cast(MONEY).alias("revenue")
        ),
        profile,
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("cohort_index")
    )
    per_customer = divide_and_round(
        F.col("cumulative_revenue"), F.col("cohort_size"), 2, profile.rounding
    )
    with_cumulative = cells.withColumn(
        "cumulative_revenue", cumulative_revenue.cast(MONEY)
    )
    return with_cumulative.withColumn("cumulative_per_customer", per_customer)


def compute_retention_by_segment(
    lines: DataFrame, scores: DataFrame, profile: Profile = MAIN
) -> DataFrame:
    """Compute retention with every cohort split by its customers' current segment."""
    customer_months = build_customer_months(lines).join(
        scores.select("customer_id", "segment"), "customer_id"
    )
    cells = with_retention(
        count_active_customers(customer_months, by=["segment"]), profile, by=["segment"]
    )
    return cells.select(
        "segment", *CELL_KEYS, "customer_count", "cohort_size", "retention_pct"
    )


def assign_customer_cohorts(lines: DataFrame) -> DataFrame:
    """Return each customer's ``cohort_month``, the month start date of their earliest dated line."""
    return filter_dated_lines(lines).groupBy("customer_id").agg(_first_month())


def with_cohort_columns(lines: DataFrame) -> DataFrame:
    """Add the customer's ``cohort_month`` and the line's ``cohort_index`` to every line."""
    customers = lines.groupBy("customer_id").agg(
        _first_month(), F.count("*").alias("_lines")
    )
    return join_lookup_table(
        lines, customers, ["customer_id"], counted_in="_lines"
    ).select(
        *lines.columns,
        format_month("cohort_month").alias("cohort_month"),
        calendar_months_between("cohort_month", "invoice_date").alias("cohort_index"),
    )


def pivot_cohorts(
    cells: DataFrame,
    value_column: str,
    indexes: Sequence[int] | None = None,
    title: str = "month_{}",
) -> DataFrame:
    """Pivot to one row per cohort and one column per month index, with nulls for missing cells.

    By default there is a column for every index in the data, which is at most one per calendar month.
    """
    if indexes is None:
        indexes = sorted(
            row[0] for row in cells.select("cohort_index").distinct().collect()
        )
    if not indexes:
        return cells.select("cohort_month").distinct()
    pivoted = (
        cells.groupBy("cohort_month")
        .pivot("cohort_index", list(indexes))
        .agg(F.max(value_column))
    )
    return pivoted.toDF("cohort_month", *map(title.format, indexes)).orderBy(
        "cohort_month"
    )


def build_heatmap(cells: DataFrame) -> DataFrame:
    """Pivot all retention percentages with :func:`pivot_cohorts`, labelling the columns for a chart."""
    return pivot_cohorts(cells, "retention_pct", title="Month {}")


def build_retention_curve(cells: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Compute mean, minimum and maximum retention per month index, weighting each cohort with a cell equally."""
    pct = F.col("retention_pct")
    decimals = profile.curve_decimals
    display_pct = (
        pct
        if decimals is None
        else round_decimal(pct, decimals, profile.rounding).cast(percent_type(decimals))
    )
    return _aggregate_by_index(
        cells,
        _mean_percentage(pct, decimals, profile.rounding).alias("avg_retention_pct"),
        F.min(display_pct).alias("min_retention_pct"),
        F.max(display_pct).alias("max_retention_pct"),
    )


def mean_retention_by_index(cells: DataFrame) -> DataFrame:
    """Compute mean retention (rounded half up to one decimal) and the contributing cohort count per month index."""
    return _aggregate_by_index(
        cells,
        _mean_percentage(F.col("retention_pct"), 1, Rounding.HALF_UP).alias(
            "avg_retention_pct"
        ),
        F.count("*").alias("cohorts_contributing"),
    )


def first_year_mean_retention(cells: DataFrame) -> DataFrame:
    """Return the mean retention for the first thirteen month indexes present in the data."""
    return (
        mean_retention_by_index(cells)
        .limit(len(FIRST_YEAR_INDEXES))
        .drop("cohorts_contributing")
    )


def preview(cells: DataFrame, num_rows: int = 30) -> DataFrame:
    """Return the first ``num_rows`` cells, ordered by cohort and month index."""
    return cells.orderBy(*CELL_KEYS).limit(num_rows)


def first_month_drop(cells: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Return one row with the retention table's dimensions and the drop in mean retention from month 0 to month 1."""

    def mean_retention_at(index: int) -> Column:
        retention_pct = F.when(F.col("cohort_index") == index, F.col("retention_pct"))
        return _mean_percentage(retention_pct, profile.curve_decimals, profile.rounding)

    summary = cells.agg(
        F.count_distinct("cohort_month").alias("cohorts"),
        F.count_distinct("cohort_index").alias("month_indexes"),
        F.count("*").alias("cells"),
        mean_retention_at(0).alias("month_0_pct"),
        mean_retention_at(1).alias("month_1_pct"),
    )
    drop = F.col("month_0_pct") - F.col("month_1_pct")
    return summary.withColumn(
        "drop_points", drop.cast(summary.schema["month_0_pct"].dataType)
    )


def early_repeat_retention(
    lines: DataFrame, within_days: int = 30, profile: Profile = MAIN
) -> DataFrame:
    """Compute retention split by whether customers bought again within ``within_days`` after their first purchase day.

    A customer counts as ``observed`` at every month index covered by the data's date range.
    """
    day = F.col("day")
    customer_window = Window.partitionBy("customer_id")
    cells = (
        filter_dated_lines(lines)
        .select("customer_id", F.to_date("invoice_date").alias("day"))
        .distinct()
        .withColumn("first_day", F.min(day).over(customer_window))
        .withColumn(
            "early_repeat",
            F.max(F.datediff(day, "first_day").between(1, within_days)).over(
                customer_window
            ),
        )
        .withColumns({"cohort": month_start("first_day"), "month": month_start(day)})
        .select("customer_id", "early_repeat", "cohort", "month")
        .distinct()
        .groupBy("early_repeat", "cohort", "month")
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "horizon",
            calendar_months_between(
                "cohort", F.max("month").over(Window.partitionBy())
            ),
        )
    )
    # The month 0 cell counts the whole cohort, so replicate it to every observed index as the denominator.
    cell_index = calendar_months_between("cohort", "month")
    indexes = F.when(cell_index == 0, F.sequence(F.lit(0), "horizon")).otherwise(
        F.array(cell_index)
    )
    retention_pct = percentage(
        F.col("active"), F.col("observed"), profile.retention_decimals, profile.rounding
    )
    return (
        cells.withColumn("cohort_index", F.explode(indexes))
        .groupBy("early_repeat", "cohort_index")
        .agg(
            F.sum(F.when(cell_index == 0, F.col("customers"))).alias("observed"),
            F.sum(
                F.when(
                    cell_index == F.col("cohort_index"), F.col("customers")
                ).otherwise(0)
            ).alias("active"),
        )
        .withColumn("retention_pct", retention_pct)
    )


def cell_key_columns(cohort_column: str, month_column: str) -> list[Column]:
    """Derive a cell's ``cohort_month`` label and ``cohort_index`` from its cohort and active month date columns."""
    return [
        format_month(cohort_column).alias("cohort_month"),
        calendar_months_between(cohort_column, month_column).alias("cohort_index"),
    ]


def compute_cell_deltas(customers: DataFrame) -> DataFrame:
    """Compute the net ``change`` in each cell's count when customers' active months go from ``before`` to ``after``.

    Both columns are arrays of distinct month start dates. Each customer decrements all their old cells
    and increments all their new ones, which also handles a move to an earlier cohort.
    """
    signed_months = F.array(
        F.struct(F.col("before").alias("months"), F.lit(-1).alias("step")),
        F.struct(F.col("after").alias("months"), F.lit(1).alias("step")),
    )
    return (
        customers.select(F.inline(signed_months))
        .select(
            F.array_min("months").alias("cohort"),
            F.explode("months").alias("month"),
            "step",
        )
        .groupBy("cohort", "month")
        .agg(F.sum("step").alias("change"))
        .select(*cell_key_columns("cohort", "month"), "change")
    )


def apply_cell_deltas(
    cells: DataFrame, deltas: DataFrame, profile: Profile = MAIN
) -> DataFrame:
    """Merge :func:`compute_cell_deltas` output into the retention table, upserting cells and dropping empty ones."""
    counts = (
        cells.select(*CELL_KEYS, F.col("customer_count").alias("change"))
        .unionByName(deltas)
        .groupBy(*CELL_KEYS)
        .agg(F.sum("change").alias("customer_count"))
        .filter(F.col("customer_count") > 0)
    )
    return with_retention(counts, profile).select(*RETENTION_SCHEMA.names)


def _first_month() -> Column:
    return month_start(F.min("invoice_date")).alias("cohort_month")


def _mean_percentage(pct: Column, decimals: int | None, rounding: Rounding) -> Column:
    """Aggregate the non-null percentages into an exactly rounded mean, or a double if ``decimals`` is None."""
    if decimals is None:
        return F.try_divide(F.sum(pct).cast("double"), F.count(pct))
    return divide_and_round(F.sum(pct), F.count(pct), decimals, rounding).cast(
        percent_type(decimals)
    )


def _aggregate_by_index(cells: DataFrame, *measures: Column) -> DataFrame:
    index = F.col("cohort_index").alias("months_since_acquisition")
    return cells.groupBy(index).agg(*measures).orderBy("months_since_acquisition")
