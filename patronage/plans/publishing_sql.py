"""Exports to downstream systems in DuckDB SQL."""

from patronage.plans.common_sql import CLEANED_LINES, CUSTOMER_SCORES, RETENTION_CELLS
from patronage.plans.retention_sql import RETENTION_CURVE
from patronage.plans.segmentation_sql import SEGMENT_SUMMARY

EXPORT_RECEIPTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS export_name, (SELECT string_agg(column_name, ',') FROM (DESCRIBE {query})) AS header,
               count(*) AS row_count, coalesce(sum({control_column}), 0)::DECIMAL(22, 2) AS control_total
        FROM ({query})"""
    for name, query, control_column in (
        ("rfm_segments", CUSTOMER_SCORES, "monetary_value"),
        ("segment_summary", SEGMENT_SUMMARY, "total_revenue"),
        ("cohort_retention", RETENTION_CELLS, "customer_count"),
        ("avg_retention_curve", RETENTION_CURVE, "avg_retention_pct"),
    )
)

CAMPAIGN_AUDIENCES = f"""
    SELECT contact_id, customer_id, segment, recency_days,
           CASE segment WHEN 'Champions' THEN 'vip' WHEN 'Loyal' THEN 'upsell' WHEN 'Dormant' THEN 'low_cost_email'
                ELSE if(recency_days >= 90, 'win_back', 'wait') END AS campaign,
           segment <> 'Dormant' AS paid_ads
    FROM crm_contacts JOIN ({CUSTOMER_SCORES}) USING (customer_id) WHERE opted_in"""

MERGED_CONTACTS = f"""
    SELECT contact_id, customer_id, opted_in, coalesce(segment, crm_tag) AS crm_tag,
           if(outcome IN ('inserted', 'updated'), TIMESTAMP '2011-12-10', updated_at) AS updated_at, outcome
    FROM (SELECT *, CASE WHEN contact_id IS NULL THEN 'inserted' WHEN segment IS NULL THEN 'unmatched'
                         WHEN segment = crm_tag THEN 'unchanged' ELSE 'updated' END AS outcome
          FROM crm_contacts FULL JOIN ({CUSTOMER_SCORES}) USING (customer_id))"""

BEST_BUNDLES = f"""
    WITH items AS (
        SELECT DISTINCT customer_id, invoice_no, stock_code FROM ({CLEANED_LINES}) WHERE stock_code NOT NULL),
    owned AS (SELECT DISTINCT customer_id, stock_code FROM items),
    loyal AS (SELECT customer_id FROM ({CUSTOMER_SCORES}) WHERE segment = 'Loyal'),
    pairs AS (
        SELECT a.stock_code AS bought_code, b.stock_code AS offer_code, count(*) AS baskets
        FROM items a JOIN items b USING (customer_id, invoice_no) GROUP BY ALL),
    totals AS (SELECT stock_code AS bought_code, count(invoice_no) AS total FROM items GROUP BY ALL),
    suitable AS (
        SELECT has.customer_id, pairs.*, baskets / total AS confidence
        FROM loyal JOIN owned has USING (customer_id) JOIN pairs ON bought_code = has.stock_code
        JOIN totals USING (bought_code)
        ANTI JOIN owned ON owned.customer_id = has.customer_id AND owned.stock_code = offer_code)
    FROM loyal LEFT JOIN suitable USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY confidence DESC, baskets DESC, offer_code, bought_code) = 1"""
