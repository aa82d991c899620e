"""DuckDB reference queries for cleaning, scoring and retention.

The queries follow the definitions directly and are not optimized for scale. Query builders take
the SQL for a table or subquery and return a query over it.
"""

SEGMENT_POSITIONS = """
    SELECT * FROM (VALUES ('Champions', 1), ('Loyal', 2), ('At-Risk', 3), ('Dormant', 4)) t(segment, position)"""


def ratio_sql(
    numerator: str, denominator: str, decimals: int, half_up: bool = False
) -> str:
    """Build an expression for the exact quotient, rounded using integer arithmetic."""
    n = f"abs(({numerator}) * 100)::HUGEINT * {10**decimals}"
    d = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    tie_correction = "0" if half_up else f"((2 * {n} + {d}) % (4 * {d}) = 2 * {d})::INT"
    scaled_quotient = (
        f"sign({numerator}) * ((2 * {n} + {d}) // (2 * {d}) - {tie_correction})"
    )
    return f"(({scaled_quotient})::DECIMAL(30, 0) * {10.0**-decimals})::DECIMAL({20 + decimals}, {decimals})"


def percent_sql(part: str, total: str, decimals: int, half_up: bool = False) -> str:
    """Build an expression for an exactly rounded percentage."""
    return f"{ratio_sql(f'100 * {part}', total, decimals, half_up)}::DECIMAL({3 + decimals}, {decimals})"


CLEANING_RULES = {
    "cancellation": "coalesce(invoice_no[1] <> 'C', true)",
    "customer": "coalesce(length(customer_id) > 0, false)",
    "amounts": "coalesce(quantity > 0 AND unit_price > 0, false)",
    "country": "coalesce(country = 'United Kingdom', false)",
    "stock_code": "coalesce(stock_code NOT IN ('M', 'BANK CHARGES', 'POST', 'D', 'DOT'), true)",
    "description": "coalesce(NOT regexp_matches(description, '[tT][eE][sS][tT]'), true)",
}
MAIN_RULES = " AND ".join(CLEANING_RULES.values())
STRICT_RULES = f"{MAIN_RULES} AND invoice_no || stock_code || description IS NOT NULL"


def cleaned_lines_sql(raw_query: str, predicate: str = MAIN_RULES) -> str:
    """Build a query that filters to valid purchase lines and adds their revenue."""
    return f"""
    SELECT * REPLACE (invoice_date::DATE AS invoice_date),
           (quantity * unit_price::DECIMAL(20, 2))::DECIMAL(12, 2) AS line_revenue
    FROM ({raw_query}) WHERE {predicate}"""


def customer_metrics_sql(
    lines_query: str, snapshot: str = "DATE '2011-12-10'", by: str = ""
) -> str:
    """Build a query for RFM metrics per customer. ``by`` is an extra grouping column with a trailing comma."""
    return f"""
    SELECT {by} customer_id, min(date_diff('day', invoice_date, {snapshot}))::INT AS recency_days,
           count(DISTINCT invoice_no) AS frequency, sum(line_revenue)::DECIMAL(22, 2) AS monetary_value
    FROM ({lines_query}) GROUP BY {by} customer_id"""


def segments_sql(scores_query: str) -> str:
    """Build a query that adds the RFM total, code and segment to the three scores."""
    return f"""
    SELECT *, r_score + f_score + m_score AS rfm_total, (100 * r_score + 10 * f_score + m_score)::VARCHAR AS rfm_code,
           ['Dormant', 'At-Risk', 'Loyal', 'Champions'][(rfm_total + 2) // 3] AS segment
    FROM ({scores_query})"""


def bucket_score_sql(column: str, comparison: str, edges: str) -> str:
    """Build a score expression: 1 plus the number of ``edges`` (in hundredths) for which the comparison holds."""
    indicators = [
        f"coalesce(({column} * 100)::DOUBLE {comparison} {edges}[{index}], false)::INT"
        for index in (1, 2, 3)
    ]
    return f"1 + {' + '.join(indicators)}"


def quartile_list_sql(column: str) -> str:
    """Build an aggregate for a column's quartiles, in hundredths so that they are exact as doubles."""
    return f"quantile_cont(({column} * 100)::DOUBLE, [0.25, 0.5, 0.75])"


def ranked_scores_sql(
    customers_query: str, partition_clause: str = "", tie_order: str = "customer_id"
) -> str:
    """Build a scoring query that buckets frequency by rank, with an optional PARTITION BY clause."""
    return segments_sql(f"""
    SELECT * EXCLUDE (days, pence, place, size), {bucket_score_sql("recency_days", "<=", "days")} AS r_score,
           greatest(1, ceil(4 * (place - 1) / greatest(size - 1, 1)))::INT AS f_score,
           {bucket_score_sql("monetary_value", ">", "pence")} AS m_score
    FROM (SELECT *, {quartile_list_sql("recency_days")} OVER ({partition_clause}) AS days,
                 {quartile_list_sql("monetary_value")} OVER ({partition_clause}) AS pence,
                 row_number() OVER ({partition_clause} ORDER BY frequency, {tie_order}) AS place, count(*) OVER ({partition_clause}) AS size
          FROM ({customers_query}))""")


def threshold_scores_sql(customers_query: str, population_query: str) -> str:
    """Build a query that scores customers against a reference population's quartile thresholds."""
    quartile_subqueries = ", ".join(
        f"(SELECT {quartile_list_sql(column)} FROM population) AS {alias}"
        for alias, column in (
            ("days", "recency_days"),
            ("orders", "frequency"),
            ("pence", "monetary_value"),
        )
    )
    return segments_sql(f"""
    WITH population AS ({population_query})
    SELECT * EXCLUDE (days, orders, pence), {bucket_score_sql("recency_days", "<=", "days")} AS r_score,
           {bucket_score_sql("frequency", ">=", "orders")} AS f_score,
           {bucket_score_sql("monetary_value", ">=", "pence")} AS m_score
    FROM (SELECT *, {quartile_subqueries} FROM ({customers_query}))""")


def lines_with_cohort_sql(lines_query: str) -> str:
    """Build a query that adds the cohort and month index to each invoice line."""
    return f"""
    SELECT *, strftime(min(invoice_date) OVER customer, '%Y-%m') AS cohort_month,
           date_diff('month', min(invoice_date) OVER customer, invoice_date)::INT AS cohort_index
    FROM ({lines_query}) WINDOW customer AS (PARTITION BY customer_id)"""


def retention_cells_sql(
    lines_query: str, decimals: int = 2, half_up: bool = False, extra: str = ""
) -> str:
    """Build a query for retention by cohort and month index. ``extra`` is an extra aggregate with a leading comma."""
    cohort_size = "max(count(DISTINCT customer_id)) OVER (PARTITION BY cohort_month)"
    return f"""
    SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS customer_count,
           {percent_sql("count(DISTINCT customer_id)", cohort_size, decimals, half_up)} AS retention_pct {extra}
    FROM ({lines_with_cohort_sql(lines_query)}) WHERE invoice_date IS NOT NULL GROUP BY cohort_month, cohort_index"""


def retention_curve_sql(
    retention_query: str, decimals: int = 2, half_up: bool = False
) -> str:
    """Build a query for the mean, min and max retention per month index."""
    decimal_type = f"DECIMAL({3 + decimals}, {decimals})"
    return f"""
    SELECT cohort_index AS months_since_acquisition,
           {ratio_sql("sum(retention_pct)", "count(*)", decimals, half_up)}::{decimal_type} AS avg_retention_pct,
           {ratio_sql("min(retention_pct)", "1", decimals, half_up)}::{decimal_type} AS min_retention_pct,
           {ratio_sql("max(retention_pct)", "1", decimals, half_up)}::{decimal_type} AS max_retention_pct
    FROM ({retention_query}) GROUP BY cohort_index"""


RAW_LINES = "SELECT * FROM raw_transactions"
FEED_LINES = "SELECT DISTINCT * EXCLUDE (posted_at) FROM invoice_feed"

CLEANED_LINES = cleaned_lines_sql(RAW_LINES)
STRICT_LINES = cleaned_lines_sql(RAW_LINES, STRICT_RULES)
EXPLORATORY_LINES = f"""
    SELECT *, quantity * unit_price::DECIMAL(20, 2) AS line_revenue FROM raw_transactions
    WHERE {CLEANING_RULES["cancellation"]} AND customer_id IS NOT NULL AND {CLEANING_RULES["amounts"]} AND {CLEANING_RULES["country"]}"""
CLEANED_FEED = cleaned_lines_sql(FEED_LINES)
HISTORY_AND_FEED = f"({CLEANED_LINES}) UNION ALL BY NAME ({CLEANED_FEED})"

CUSTOMER_METRICS = customer_metrics_sql(CLEANED_LINES)
CUSTOMER_SCORES = ranked_scores_sql(CUSTOMER_METRICS)
RETENTION_CELLS = retention_cells_sql(CLEANED_LINES)
