"""DuckDB SQL for the expected results of the pipelines that load worksheet rows."""

from patronage.plans.common_sql import (
    STRICT_RULES,
    cleaned_lines_sql,
    retention_curve_sql,
    customer_metrics_sql,
    ranked_scores_sql,
    retention_cells_sql,
)
from patronage.plans.loading_sql import accepted

_LOADED_LINES = accepted("Year 2010-2011")

STRICT_WORKSHEET_CURVE = retention_curve_sql(
    retention_cells_sql(cleaned_lines_sql(_LOADED_LINES, STRICT_RULES), half_up=True),
    decimals=1,
    half_up=True,
)

RESUMED_STAGE_COUNTS = f"""
    WITH loaded AS ({_LOADED_LINES}), lines AS ({cleaned_lines_sql("FROM loaded")}),
         scores AS ({ranked_scores_sql(customer_metrics_sql("FROM lines"))}), cells AS ({retention_cells_sql("FROM lines")})
    SELECT 'load' AS stage, 1 AS position, 1 AS attempt, count(*) AS row_count FROM loaded
    UNION ALL SELECT 'clean', 2, 1, count(*) FROM lines
    UNION ALL SELECT 'score', 3, 2, count(*) FROM scores
    UNION ALL SELECT 'cohorts', 4, 2, count(*) FROM cells
    UNION ALL SELECT 'export', 5, 2, (SELECT count(*) + count(DISTINCT segment) FROM scores)
                                     + (SELECT count(*) + count(DISTINCT cohort_index) FROM cells)"""
