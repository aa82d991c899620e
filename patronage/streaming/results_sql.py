"""DuckDB batch queries that define each streaming job's expected output once the feed is fully consumed."""

from patronage.plans.common_sql import (
    CLEANED_FEED,
    CLEANED_LINES,
    CUSTOMER_METRICS,
    FEED_LINES,
    HISTORY_AND_FEED,
    CLEANING_RULES,
    customer_metrics_sql,
    retention_cells_sql,
    threshold_scores_sql,
)
from patronage.plans.quality_sql import monthly_revenue_sql

FEED_QUALITY = f"""
    SELECT posted_at::DATE AS posted_day,
           CASE {" ".join(f"WHEN NOT {rule} THEN '{name}'" for name, rule in CLEANING_RULES.items())} ELSE 'kept' END AS outcome,
           count(DISTINCT line_id) AS line_count, count(*) - count(DISTINCT line_id) AS redelivered,
           count(DISTINCT line_id) FILTER (invoice_date::DATE < posted_at::DATE) AS backdated
    FROM invoice_feed GROUP BY 1, 2"""

FEED_MONTHLY_REVENUE = monthly_revenue_sql(FEED_LINES)

FEED_CUSTOMER_TOTALS = f"""
    SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice_no) AS frequency,
           sum(line_revenue)::DECIMAL(22, 2) AS monetary_value
    FROM ({CLEANED_FEED}) GROUP BY customer_id"""

SCORES_BY_FROZEN_QUARTILES = threshold_scores_sql(
    customer_metrics_sql(HISTORY_AND_FEED, "DATE '2012-06-09'")
    + " HAVING count(line_id) > 0",
    CUSTOMER_METRICS,
)

LIVE_RETENTION_CELLS = retention_cells_sql(HISTORY_AND_FEED)

FOLLOWUP_OFFERS = f"""
    SELECT customer_id, days[1] AS first_purchase, days[2] AS second_purchase,
           if(days[2] - days[1] < 7, NULL, days[1] + 7) AS offer_from, offer_from + 7 AS offer_until
    FROM (SELECT customer_id, list(DISTINCT invoice_date ORDER BY invoice_date) AS days
          FROM ({CLEANED_FEED}) ANTI JOIN ({CLEANED_LINES}) USING (customer_id)
          WHERE invoice_date IS NOT NULL GROUP BY customer_id)"""

WINBACK_TRIGGERS = f"""
    SELECT customer_id, invoice_date AS last_purchase, invoice_date + 90 AS trigger_date,
           lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS returned_on
    FROM (SELECT DISTINCT customer_id, invoice_date FROM ({HISTORY_AND_FEED}) WHERE invoice_date IS NOT NULL)
    QUALIFY coalesce(returned_on > trigger_date, true)
            AND trigger_date < (SELECT max(posted_at)::DATE FROM invoice_feed)"""
