"""DuckDB reference queries for feature scaling, segment inertia and cluster assignment."""

from patronage.plans.common_sql import (
    CUSTOMER_SCORES,
    HISTORY_AND_FEED,
    customer_metrics_sql,
)


def _min_max_scale_sql(column: str) -> str:
    return f"coalesce(({column} - min({column}) OVER ()) / nullif(max({column}) OVER () - min({column}) OVER (), 0), 0)"


_SCALED_FEATURES = f"""
    SELECT customer_id, 1 - {_min_max_scale_sql("recency_days")} AS r_scaled, {_min_max_scale_sql("frequency")} AS f_scaled,
           {_min_max_scale_sql("monetary_value::DOUBLE")} AS m_scaled, segment
    FROM ({CUSTOMER_SCORES}) WHERE recency_days IS NOT NULL"""

SCALED_METRICS = f"SELECT * EXCLUDE (segment) FROM ({_SCALED_FEATURES})"

SEGMENT_INERTIA = f"""
    SELECT segment, count(*) AS customers, min(r) AS centre_r, min(f) AS centre_f, min(m) AS centre_m,
           sum(pow(r_scaled - r, 2) + pow(f_scaled - f, 2) + pow(m_scaled - m, 2)) AS inertia,
           sum(inertia) OVER () AS total_inertia
    FROM (SELECT *, avg(r_scaled) OVER own AS r, avg(f_scaled) OVER own AS f, avg(m_scaled) OVER own AS m
          FROM ({_SCALED_FEATURES}) WINDOW own AS (PARTITION BY segment))
    GROUP BY segment"""

CUSTOMER_CLUSTER_ASSIGNMENTS = f"""
    WITH numbered AS (
        SELECT *, [recency_min, frequency_min, monetary_min, recency_divisor, frequency_divisor, monetary_divisor]
                  || flatten([[centre.r, centre.f, centre.m] FOR centre IN centres]) AS numbers
        FROM cluster_models),
    model AS (
        FROM numbered
        WHERE len(centres) > 0 AND len([number FOR number IN numbers IF isfinite(number)]) = len(numbers)
              AND least(recency_divisor, frequency_divisor, monetary_divisor) > 0
        ORDER BY saved_at DESC, model_id DESC LIMIT 1),
    recent AS (
        {customer_metrics_sql(HISTORY_AND_FEED, "DATE '2012-06-09'")} HAVING count(line_id) FILTER (invoice_date NOT NULL) > 0),
    scaled AS (
        SELECT customer_id, model_id, 1 - (recency_days - recency_min) / recency_divisor AS r_scaled,
               (frequency - frequency_min) / frequency_divisor AS f_scaled,
               (monetary_value::DOUBLE - monetary_min) / monetary_divisor AS m_scaled,
               generate_subscripts(centres, 1)::INT - 1 AS cluster, unnest(centres) AS centre
        FROM recent, model)
    SELECT * EXCLUDE (centre),
           sqrt(pow(r_scaled - centre.r, 2) + pow(f_scaled - centre.f, 2) + pow(m_scaled - centre.m, 2)) AS distance
    FROM scaled QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, cluster) = 1"""
