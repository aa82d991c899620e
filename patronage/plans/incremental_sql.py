"""Expected results of the incremental jobs, fully recomputed from all lines in DuckDB SQL."""

from patronage.plans.common_sql import (
    CUSTOMER_SCORES,
    HISTORY_AND_FEED,
    RETENTION_CELLS,
    retention_curve_sql,
    customer_metrics_sql,
    ranked_scores_sql,
    retention_cells_sql,
)

REFRESHED_SCORES = f"""
    WITH lines AS (SELECT *, max(invoice_date) OVER () + 1 AS today FROM ({HISTORY_AND_FEED}))
    SELECT now.*, was.segment AS previous_segment
    FROM ({ranked_scores_sql(customer_metrics_sql("SELECT * FROM lines", "today"))}) now
    LEFT JOIN ({CUSTOMER_SCORES}) was USING (customer_id)"""

_CLOSED_PERIOD = f"SELECT * FROM ({HISTORY_AND_FEED}) WHERE line_id IS NULL OR invoice_date < DATE '2011-12-10'"

BACKFILLED_RETENTION = f"""
    SELECT cohort_month, cohort_index, coalesce(was.customer_count, 0) AS count_before,
           coalesce(now.customer_count, 0) AS count_after, now.retention_pct, coalesce(late, 0) AS late_lines
    FROM ({RETENTION_CELLS}) was
    FULL JOIN ({retention_cells_sql(_CLOSED_PERIOD, extra=", count(line_id) AS late")}) now USING (cohort_month, cohort_index)"""

DASHBOARD_EDITIONS = " UNION ALL ".join(
    f"""SELECT '{edition}' AS edition, cells.*, avg_retention_pct, totals.*
        FROM ({cells_query}) cells JOIN ({retention_curve_sql(cells_query)}) ON cohort_index = months_since_acquisition,
             (SELECT count(*) AS exported_customers,
                     coalesce(sum(monetary_value), 0)::DECIMAL(22, 2) AS exported_revenue
              FROM ({scores_query})) totals"""
    for edition, cells_query, scores_query in (
        ("initial", RETENTION_CELLS, CUSTOMER_SCORES),
        ("backfilled", retention_cells_sql(_CLOSED_PERIOD), CUSTOMER_SCORES),
        (
            "refreshed",
            retention_cells_sql(HISTORY_AND_FEED),
            customer_metrics_sql(HISTORY_AND_FEED),
        ),
    )
)
