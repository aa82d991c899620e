"""DuckDB reference queries for the customer metric distributions."""

from patronage.plans.common_sql import CUSTOMER_METRICS, CUSTOMER_SCORES, ratio_sql
from patronage.schemas import METRIC_COLUMNS


def percentile_sql(sorted_values: str, percent: str) -> str:
    """Build an expression for the exact percentile of a sorted list."""
    position = f"((len({sorted_values}) - 1) * {percent})"
    lower = f"{sorted_values}[{position} // 100 + 1]"
    upper = f"{sorted_values}[({position} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({position} % 100)::DECIMAL(2, 0) * 0.01)"


def sorted_values_sql(query: str, *columns: str) -> str:
    """Build a query with one row per column: its name as ``metric`` and its sorted non-null values as ``items``."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS metric, list({name}::DECIMAL(22, 2) ORDER BY {name}) AS items
            FROM ({query}) WHERE {name} IS NOT NULL"""
        for name in columns
    )


def summary_statistics_sql(query: str, *columns: str) -> str:
    """Build a query for each column's count, mean, standard deviation, min, max and quartiles."""
    percentiles = {
        "minimum": "0",
        "q1": "25",
        "median": "50",
        "q3": "75",
        "maximum": "100",
    }
    scaled_exprs = {
        name: f"100 * {percentile_sql('items', percent)}"
        for name, percent in percentiles.items()
    }
    return f"""
    SELECT metric, coalesce(len(items), 0) AS value_count, {ratio_sql("list_sum(items)", "len(items)", 2)} AS mean,
           round_even(list_stddev_samp(items), 2)::DECIMAL(22, 2) AS std,
           {", ".join(f"{ratio_sql(expr, '100', 2)} AS {name}" for name, expr in scaled_exprs.items())}
    FROM ({sorted_values_sql(query, *columns)})"""


_METRIC_LISTS = sorted_values_sql(CUSTOMER_METRICS, *METRIC_COLUMNS)

METRIC_STATISTICS = summary_statistics_sql(CUSTOMER_METRICS, *METRIC_COLUMNS)

METRIC_PERCENTILES = f"""
    SELECT metric, percentile, {percentile_sql("items", "percentile")}::DOUBLE AS value
    FROM (SELECT *, unnest([25, 50, 75, 95, 97, 99]) AS percentile FROM ({_METRIC_LISTS}))"""

METRIC_HISTOGRAMS = f"""
    WITH ranges AS (
        SELECT *, {percentile_sql("items", "99")} AS cap, CASE WHEN cap = items[1] THEN 0.5 ELSE 0 END AS margin,
               items[1] - margin AS low, (cap + margin - low) * 0.025 AS width
        FROM ({_METRIC_LISTS}) WHERE items IS NOT NULL),
    bins AS (
        SELECT *, low + bin * width AS lo, lo + width AS hi
        FROM (SELECT *, unnest(range(40))::TINYINT AS bin FROM ranges))
    SELECT metric, bin::INT AS bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi,
           len([item FOR item IN items
                IF least(item, cap) >= bins.lo AND (least(item, cap) < bins.hi OR bins.bin = 39)]) AS customers
    FROM bins"""

SCATTER_POINTS = f"""
    WITH scores AS ({CUSTOMER_SCORES}),
    caps AS (
        SELECT segment, {percentile_sql("items", "97")} AS cap
        FROM (SELECT segment, list(monetary_value ORDER BY monetary_value) AS items FROM scores GROUP BY segment))
    SELECT customer_id, segment, recency_days, frequency, least(monetary_value, cap)::DOUBLE AS capped_spend
    FROM scores JOIN caps USING (segment)"""

_CAPPED_LISTS = f"""
    SELECT segment, metric, cap, list(least(item, cap) ORDER BY item) AS items
    FROM (UNPIVOT (SELECT segment, COLUMNS({list(METRIC_COLUMNS)})::DECIMAL(22, 2) FROM ({CUSTOMER_SCORES}))
          ON COLUMNS(* EXCLUDE segment) INTO NAME metric VALUE item)
    JOIN (SELECT metric, {percentile_sql("items", "95")} AS cap FROM ({_METRIC_LISTS})) USING (metric)
    GROUP BY segment, metric, cap"""

SEGMENT_MEDIANS = f"""
    SELECT segment, metric, len(items) AS customers, cap::DOUBLE AS cap, {percentile_sql("items", "50")}::DOUBLE AS median
    FROM ({_CAPPED_LISTS})"""

SEGMENT_DENSITIES = f"""
    WITH grid AS (
        SELECT segment, metric, items::DOUBLE[] AS v, list_stddev_samp(items) * pow(len(items), -0.2) AS h,
               unnest(range(100))::INT AS point
        FROM ({_CAPPED_LISTS}) WHERE items[1] < items[-1]),
    placed AS (SELECT *, v[1] + (v[-1] - v[1]) * point / 99 AS x FROM grid),
    summed AS (
        SELECT *, list_avg([exp(-pow((x - item) / h, 2) / 2) FOR item IN v]) / (h * sqrt(2 * pi())) AS height
        FROM placed)
    SELECT segment, metric, point, x, CASE WHEN height < 1e-100 THEN 0 ELSE height END AS density FROM summed"""
