"""Data profiling of raw and cleaned lines in DuckDB SQL."""

from patronage.plans.common_sql import (
    CLEANED_LINES,
    CUSTOMER_METRICS,
    RAW_LINES,
    CLEANING_RULES,
    percent_sql,
)
from patronage.plans.distributions_sql import summary_statistics_sql

RAW_OVERVIEW = """
    SELECT count(*) AS row_count, 8 AS column_count,
           min(invoice_date) AS first_invoice_at, max(invoice_date) AS last_invoice_at,
           count(DISTINCT country) AS countries, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (invoice_no[1] = 'C') AS cancelled_lines
    FROM raw_transactions"""

MISSING_VALUES = f"""
    SELECT column_name, total - filled AS missing_count, {percent_sql("(total - filled)", "total", 2)} AS missing_pct
    FROM (UNPIVOT (SELECT count(COLUMNS(*)), count(*) AS total FROM raw_transactions)
          ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled)
    WHERE filled < total"""

AMOUNT_STATISTICS = f"SELECT * RENAME (metric AS column_name) FROM ({summary_statistics_sql(RAW_LINES, 'quantity', 'unit_price')})"


def monthly_revenue_sql(lines_query: str) -> str:
    """Build a query that sums positive line revenue by month."""
    return f"""
    SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, sum(amount)::DECIMAL(22, 2) AS revenue
    FROM (SELECT *, quantity * unit_price::DECIMAL(20, 2) AS amount FROM ({lines_query}))
    WHERE amount > 0 AND invoice_date IS NOT NULL GROUP BY 1"""


MONTHLY_REVENUE = monthly_revenue_sql(RAW_LINES)

_FUNNEL_STEPS = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{name}' AS rule, count(*) AS rows_left, count(DISTINCT customer_id) AS customers_left
        FROM raw_transactions WHERE {" AND ".join(["true", *CLEANING_RULES.values()][: step + 1])}"""
    for step, name in enumerate(["raw", *CLEANING_RULES])
)

CLEANING_FUNNEL = f"""
    SELECT step, rule, rows_left, coalesce(lag(rows_left) OVER (ORDER BY step) - rows_left, 0) AS rows_dropped,
           customers_left
    FROM ({_FUNNEL_STEPS})"""

RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, count(*) AS row_count, count(*) - count(customer_id) AS null_customers,
               count(*) FILTER (quantity <= 0) AS bad_quantity, count(*) FILTER (unit_price <= 0) AS bad_price
        FROM ({lines_query})"""
    for name, lines_query in (
        ("raw_transactions", RAW_LINES),
        ("cleaned_transactions", CLEANED_LINES),
    )
)

CLEANED_OVERVIEW = f"""
    SELECT min(invoice_date) AS earliest_date, max(invoice_date) AS latest_date,
           count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice_no) AS unique_invoices,
           sum(line_revenue)::DECIMAL(22, 2) AS total_revenue
    FROM ({CLEANED_LINES})"""

DUPLICATE_LINES = f"""
    SELECT *, count(*) AS copies, (sum(line_revenue) - min(line_revenue))::DECIMAL(22, 2) AS extra_revenue
    FROM ({CLEANED_LINES}) GROUP BY ALL HAVING count(*) > 1"""

NET_SPEND = f"""
    WITH cancellations AS (
        SELECT customer_id, count(*) AS lines, -sum(quantity * unit_price::DECIMAL(20, 2)) AS amount
        FROM raw_transactions
        WHERE invoice_no[1] = 'C' AND quantity < 0 AND unit_price > 0 AND {CLEANING_RULES["customer"]}
              AND {CLEANING_RULES["country"]} AND {CLEANING_RULES["stock_code"]} AND {CLEANING_RULES["description"]}
        GROUP BY customer_id)
    SELECT customer_id, coalesce(monetary_value, 0) AS gross_spend, coalesce(lines, 0) AS cancelled_lines,
           coalesce(amount, 0)::DECIMAL(22, 2) AS cancelled_value,
           (gross_spend - cancelled_value)::DECIMAL(22, 2) AS net_spend
    FROM ({CUSTOMER_METRICS}) FULL JOIN cancellations USING (customer_id)"""
