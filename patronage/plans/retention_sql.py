"""Cohort tables in DuckDB SQL."""

from patronage.plans.common_sql import (
    CLEANED_LINES,
    CUSTOMER_SCORES,
    EXPLORATORY_LINES,
    RETENTION_CELLS,
    STRICT_LINES,
    cleaned_lines_sql,
    retention_curve_sql,
    percent_sql,
    ratio_sql,
    retention_cells_sql,
    lines_with_cohort_sql,
)
from patronage.plans.loading_sql import accepted

_REVENUE_AGGREGATE = ", sum(line_revenue)::DECIMAL(22, 2) AS revenue"


def _first_year_pivot_sql(cells_query: str, value_column: str) -> str:
    month_columns = ", ".join(
        f"max({value_column}) FILTER (cohort_index = {index}) AS month_{index}"
        for index in range(13)
    )
    return f"SELECT cohort_month, {month_columns} FROM ({cells_query}) GROUP BY cohort_month"


STRICT_RETENTION_CELLS = retention_cells_sql(STRICT_LINES, half_up=True)
LINES_WITH_COHORT = lines_with_cohort_sql(CLEANED_LINES)
COUNT_MATRIX = _first_year_pivot_sql(RETENTION_CELLS, "customer_count")
EXPLORATORY_RETENTION_MATRIX = _first_year_pivot_sql(
    retention_cells_sql(EXPLORATORY_LINES, decimals=1), "retention_pct"
)
RETENTION_CURVE = retention_curve_sql(RETENTION_CELLS)

ACTIVE_MONTHS = f"""
    SELECT DISTINCT customer_id, strftime(invoice_date, '%Y-%m') AS active_month, cohort_month, cohort_index
    FROM ({LINES_WITH_COHORT}) WHERE invoice_date IS NOT NULL"""

CUSTOMER_COHORTS = f"SELECT DISTINCT customer_id, cohort_month FROM ({ACTIVE_MONTHS})"

EXPLORATORY_RETENTION_CURVE = f"""
    SELECT cohort_index AS months_since_acquisition, avg(retention_pct) AS avg_retention_pct,
           min(retention_pct) AS min_retention_pct, max(retention_pct) AS max_retention_pct
    FROM ({retention_cells_sql(EXPLORATORY_LINES, decimals=1)}) GROUP BY 1"""

FIRST_YEAR_RETENTION = f"""
    SELECT months_since_acquisition, avg_retention_pct FROM ({retention_curve_sql(RETENTION_CELLS, 1, half_up=True)})
    QUALIFY rank() OVER (ORDER BY months_since_acquisition) <= 13"""

STRICT_MEAN_RETENTION = f"""
    SELECT cohort_index AS months_since_acquisition,
           {ratio_sql("sum(retention_pct)", "count(*)", 1, half_up=True)}::DECIMAL(4, 1) AS avg_retention_pct,
           count(*) AS cohorts_contributing
    FROM ({STRICT_RETENTION_CELLS}) GROUP BY cohort_index"""

FIRST_MONTH_DROP = f"""
    WITH points AS ({RETENTION_CURVE})
    SELECT *, (month_0_pct - month_1_pct)::DECIMAL(5, 2) AS drop_points
    FROM (SELECT count(DISTINCT cohort_month) AS cohorts, count(DISTINCT cohort_index) AS month_indexes,
                 count(*) AS cells,
                 (SELECT avg_retention_pct FROM points WHERE months_since_acquisition = 0) AS month_0_pct,
                 (SELECT avg_retention_pct FROM points WHERE months_since_acquisition = 1) AS month_1_pct
          FROM ({RETENTION_CELLS}))"""

COHORT_REVENUE = f"""
    SELECT *, {ratio_sql("cumulative_revenue", "cohort_size", 2)} AS cumulative_per_customer
    FROM (SELECT cohort_month, cohort_index, first(customer_count) OVER so_far AS cohort_size, revenue,
                 (sum(revenue) OVER so_far)::DECIMAL(22, 2) AS cumulative_revenue
          FROM ({retention_cells_sql(CLEANED_LINES, extra=_REVENUE_AGGREGATE)})
          WINDOW so_far AS (PARTITION BY cohort_month ORDER BY cohort_index))"""

RETENTION_BY_SEGMENT = f"""
    SELECT *, {percent_sql("customer_count", "cohort_size", 2)} AS retention_pct
    FROM (SELECT segment, cohort_month, cohort_index, count(*) AS customer_count,
                 max(count(*)) OVER (PARTITION BY segment, cohort_month) AS cohort_size
          FROM ({ACTIVE_MONTHS}) JOIN ({CUSTOMER_SCORES}) USING (customer_id) GROUP BY 1, 2, 3)"""

EARLY_REPEAT_RETENTION = f"""
    WITH lines AS (
        SELECT *, min(invoice_date) OVER (PARTITION BY customer_id) AS first_day, max(invoice_date) OVER () AS last_day
        FROM ({LINES_WITH_COHORT}) WHERE invoice_date IS NOT NULL),
    watched AS (
        SELECT bool_or(invoice_date - first_day BETWEEN 1 AND 30) AS early_repeat,
               list(DISTINCT cohort_index) AS bought,
               range(max(date_diff('month', first_day, last_day)) + 1) AS indexes
        FROM lines GROUP BY customer_id),
    counted AS (
        SELECT early_repeat, cohort_index, count(*) AS observed,
               count(*) FILTER (list_contains(bought, cohort_index)) AS active
        FROM (SELECT *, unnest(indexes)::INT AS cohort_index FROM watched) GROUP BY 1, 2)
    SELECT *, {percent_sql("active", "observed", 2)} AS retention_pct FROM counted"""

_OLDER = accepted("Year 2009-2010")
_NEWER = accepted("Year 2010-2011")

TWO_YEAR_RETENTION = retention_cells_sql(
    cleaned_lines_sql(f"({_NEWER}) UNION ALL (({_OLDER}) EXCEPT ALL ({_NEWER}))"),
    extra=_REVENUE_AGGREGATE,
)
