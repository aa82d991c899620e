"""DuckDB SQL for RFM scores and segment reports."""

from patronage.plans.common_sql import (
    CLEANED_LINES,
    CUSTOMER_METRICS,
    CUSTOMER_SCORES,
    EXPLORATORY_LINES,
    RAW_LINES,
    CLEANING_RULES,
    SEGMENT_POSITIONS,
    STRICT_LINES,
    cleaned_lines_sql,
    customer_metrics_sql,
    percent_sql,
    ranked_scores_sql,
    ratio_sql,
    threshold_scores_sql,
)

STRICT_SCORES = threshold_scores_sql(
    customer_metrics_sql(STRICT_LINES), customer_metrics_sql(STRICT_LINES)
)

EXPLORATORY_SCORES = ranked_scores_sql(
    f"""
    SELECT customer_id, floor(epoch(TIMESTAMP '2011-12-10' - max(invoice_date)) / 86400)::INT AS recency_days,
           count(DISTINCT invoice_no) AS frequency, sum(line_revenue)::DECIMAL(22, 2) AS monetary_value
    FROM ({EXPLORATORY_LINES}) GROUP BY customer_id""",
    tie_order="if(regexp_full_match(customer_id, '[0-9]+'), lpad(customer_id, 99, '0'), NULL) NULLS LAST, customer_id",
)

_ANY_COUNTRY_RULES = " AND ".join(
    {**CLEANING_RULES, "country": "country IS NOT NULL"}.values()
)

SCORES_BY_COUNTRY = ranked_scores_sql(
    customer_metrics_sql(
        cleaned_lines_sql(RAW_LINES, _ANY_COUNTRY_RULES), by="country,"
    ),
    "PARTITION BY country",
)

FREQUENCY_RANKS = f"""
    SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank
    FROM ({CUSTOMER_METRICS})"""

SEGMENT_SUMMARY = f"""
    SELECT segment, count(*) AS customer_count, {ratio_sql("sum(recency_days)", "count(recency_days)", 2)} AS avg_recency,
           {ratio_sql("sum(frequency)", "count(*)", 2)} AS avg_frequency,
           {ratio_sql("sum(monetary_value)", "count(*)", 2)} AS avg_monetary,
           sum(monetary_value)::DECIMAL(22, 2) AS total_revenue,
           {percent_sql("sum(monetary_value)", "sum(sum(monetary_value)) OVER ()", 1)} AS revenue_share_pct,
           {percent_sql("count(*)", "sum(count(*)) OVER ()", 1)} AS customer_share_pct
    FROM ({CUSTOMER_SCORES}) GROUP BY segment"""

SEGMENT_COUNTS = (
    f"SELECT segment, count(*) AS customers FROM ({CUSTOMER_SCORES}) GROUP BY segment"
)

CHAMPIONS = f"SELECT * FROM ({CUSTOMER_SCORES}) WHERE rfm_total >= 10"

STRICT_SEGMENT_SUMMARY = f"""
    SELECT segment, size AS customer_count,
           {percent_sql("size", "sum(size) OVER ()", 1, half_up=True)} AS customer_pct,
           {ratio_sql("days", "dated", 1, half_up=True)} AS avg_recency_days,
           {ratio_sql("orders", "size", 1, half_up=True)} AS avg_orders,
           {ratio_sql("spend", "size", 2, half_up=True)} AS avg_spend, spend::DECIMAL(22, 2) AS total_revenue,
           {percent_sql("spend", "sum(spend) OVER ()", 1, half_up=True)} AS revenue_share_pct
    FROM (SELECT segment, count(*) AS size, count(recency_days) AS dated, sum(recency_days) AS days,
                 sum(frequency) AS orders, sum(monetary_value) AS spend
          FROM ({STRICT_SCORES}) GROUP BY segment)"""

STRICT_REVENUE_REPORT = f"""
    SELECT * EXCLUDE (customer_pct) RENAME (customer_count AS customers) FROM ({STRICT_SEGMENT_SUMMARY})"""

SEGMENT_SHARES = f"""
    SELECT segment, position, customer_count AS customers, total_revenue AS revenue,
           customer_share_pct AS cust_pct, revenue_share_pct AS rev_pct
    FROM ({SEGMENT_POSITIONS}) LEFT JOIN ({SEGMENT_SUMMARY}) USING (segment)"""

SPEND_RANKS = f"""
    SELECT customer_id, segment, rfm_code, monetary_value,
           rank() OVER (PARTITION BY segment ORDER BY monetary_value DESC) AS spend_rank
    FROM ({CUSTOMER_SCORES})"""

REVENUE_CONCENTRATION = f"""
    WITH ladder AS (
        SELECT row_number() OVER richest AS customers, sum(monetary_value) OVER richest AS revenue,
               monetary_value AS min_spend, sum(monetary_value) OVER () AS total
        FROM ({CUSTOMER_METRICS}) WINDOW richest AS (ORDER BY monetary_value DESC, customer_id))
    SELECT top_pct::INT AS top_pct, customers, revenue::DECIMAL(22, 2) AS revenue, min_spend,
           {percent_sql("revenue", "total", 1)} AS revenue_share_pct
    FROM (SELECT top_pct, ceil((SELECT count(*) FROM ladder) * top_pct / 100)::BIGINT AS customers
          FROM range(1, 101) t(top_pct))
    JOIN ladder USING (customers)"""

VARIANT_DISAGREEMENT = f"""
    SELECT coalesce(m.segment, 'Absent') AS main_segment, coalesce(s.segment, 'Absent') AS strict_segment,
           coalesce(n.segment, 'Absent') AS notebook_segment, count(*) AS customers,
           main_segment = strict_segment AND strict_segment = notebook_segment AS all_agree
    FROM ({CUSTOMER_SCORES}) m
    FULL JOIN ({STRICT_SCORES}) s USING (customer_id)
    FULL JOIN ({EXPLORATORY_SCORES}) n USING (customer_id)
    GROUP BY 1, 2, 3"""

_SNAPSHOTS = (
    "list_append([make_date(2011, m, 1) FOR m IN range(1, 13)], DATE '2011-12-10')"
)
_LINES_BY_SNAPSHOT = f"""
    SELECT * FROM (SELECT *, unnest({_SNAPSHOTS}) AS taken FROM ({CLEANED_LINES})) WHERE invoice_date < taken"""

SEGMENT_PERIODS = f"""
    WITH numbered AS (
        SELECT *, lead(taken) OVER (PARTITION BY customer_id ORDER BY taken) AS following,
               row_number() OVER (PARTITION BY customer_id ORDER BY taken)
               - row_number() OVER (PARTITION BY customer_id, segment ORDER BY taken) AS stretch
        FROM ({ranked_scores_sql(customer_metrics_sql(_LINES_BY_SNAPSHOT, "taken", "taken,"), "PARTITION BY taken")}))
    SELECT customer_id, min(taken) AS valid_from, arg_max_null(following, taken) AS valid_to, segment
    FROM numbered GROUP BY customer_id, segment, stretch"""

_PREVIOUS_METRICS = customer_metrics_sql(
    f"SELECT * FROM ({CLEANED_LINES}) WHERE invoice_date < DATE '2011-09-11'",
    "DATE '2011-09-11'",
)

SEGMENT_MIGRATION = f"""
    SELECT *, {percent_sql("customers", "sum(customers) OVER (PARTITION BY from_segment)", 1)} AS share_pct
    FROM (SELECT coalesce(was.segment, 'New') AS from_segment, now.segment AS to_segment, count(*) AS customers,
                 sum(now.monetary_value)::DECIMAL(22, 2) AS revenue
          FROM ({CUSTOMER_SCORES}) now LEFT JOIN ({ranked_scores_sql(_PREVIOUS_METRICS)}) was USING (customer_id) GROUP BY 1, 2)"""
