import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.operators.estimates import (
    approximate_scores,
    build_daily_summaries,
    estimate_period_counts,
)
from patronage.plans import estimates
from patronage.plans.common_sql import (
    CLEANED_LINES,
    CUSTOMER_METRICS,
    CUSTOMER_SCORES,
    RETENTION_CELLS,
)
from tests.support import assert_matches_sql, rows, run_sql, to_pandas

EXACT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {period} AS period, count(*) AS lines, sum(line_revenue) AS revenue,
               count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices
        FROM ({CLEANED_LINES}) GROUP BY period HAVING period IS NOT NULL"""
    for grain, period in (
        ("day", "invoice_date::TEXT"),
        ("month", "left(invoice_date::TEXT, 7)"),
        ("all", "'all'"),
    )
)


@pytest.fixture(params=["sample_source", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=2)


def test_approx_percentiles_are_within_rank_error(spark, source):
    customers = run_sql(CUSTOMER_METRICS, source).to_pandas()
    actual = rows(estimates.approx_rfm_quantiles(spark, source))
    assert len(actual) == 18
    for metric, percent, count, value in actual:
        values = customers[metric].dropna().astype(float)
        assert count == len(values)
        assert (values < value).sum() <= (percent / 100 + 0.0001) * count + 1
        assert (values <= value).sum() >= (percent / 100 - 0.0001) * count - 1


def test_approx_scores_have_exact_metrics_and_few_mismatches(spark, source):
    scores = estimates.approx_rfm_scores(spark, source).toArrow()
    assert_matches_sql(scores.select(range(4)), CUSTOMER_METRICS, source)
    assert (
        len(set(rows(scores)) - set(rows(run_sql(CUSTOMER_SCORES, source))))
        <= 0.003 * scores.num_rows + 6
    )


@pytest.mark.parametrize(
    "pattern", ["%d", "ACCOUNT-ØØ-%012d"], ids=["short ids", "long shared stem"]
)
def test_approx_frequency_scores_split_large_tie_by_customer_id_near_quartiles(
    spark, pattern
):
    count, id_col = 50_000, F.col("id")
    customers_df = spark.range(count).select(
        F.format_string(pattern, id_col).alias("customer_id"),
        (id_col % 300).alias("recency_days"),
        F.when(id_col % 10 == 0, 2).otherwise(1).cast("long").alias("frequency"),
        id_col.cast("decimal(22,2)").alias("monetary_value"),
    )
    actual = to_pandas(approximate_scores(customers_df)).sort_values(
        ["frequency", "customer_id"]
    )
    assert actual["f_score"].is_monotonic_increasing
    for score in ("f_score", "m_score"):
        assert np.bincount(actual[score])[1:].cumsum() == pytest.approx(
            np.arange(1, 5) * count / 4, abs=0.001 * count
        )


def test_approx_retention_has_exact_cells_and_counts_within_tolerance(spark, source):
    actual = rows(estimates.approx_cohort_retention(spark, source))
    exact = rows(run_sql(RETENTION_CELLS, source))
    assert [cell[:3] for cell in actual] == [
        (month, index, approx_count(count)) for month, index, count, _ in exact
    ]
    cohort_sizes = {month: count for month, index, count, _ in actual if index == 0}
    for month, _, count, retention_pct in actual:
        assert float(retention_pct) == pytest.approx(
            min(100, 100 * count / cohort_sizes[month]), abs=0.00501
        )


def test_period_counts_have_exact_totals_and_distinct_counts_within_tolerance(
    spark, source
):
    expected = [
        (*row[:4], approx_count(row[4]), approx_count(row[5]))
        for row in rows(run_sql(EXACT_COUNTS_SQL, source))
    ]
    assert rows(estimates.approx_distinct_counts(spark, source)) == expected


def test_merging_batch_summaries_does_not_double_count_customers(spark):
    def make_batch(start_id: int):
        return spark.range(start_id, start_id + 200_000).selectExpr(
            "string(id) AS customer_id",
            "'' AS invoice_no",
            "DATE '2011-01-01' AS invoice_date",
            "1.00 AS line_revenue",
        )

    merged_df = estimate_period_counts(
        build_daily_summaries(make_batch(0)).unionByName(
            build_daily_summaries(make_batch(100_000))
        )
    )
    assert [row[2:] for row in rows(merged_df)] == [
        (400_000, 400_000, approx_count(300_000), 1)
    ] * 3


def test_estimates_handle_empty_input(spark, empty_source):
    assert rows(estimates.approx_distinct_counts(spark, empty_source)) == [
        ("all", "all", 0, 0, 0, 0)
    ]
    assert [
        row[2:] for row in rows(estimates.approx_rfm_quantiles(spark, empty_source))
    ] == [(0, None)] * 18
    assert rows(estimates.approx_rfm_scores(spark, empty_source)) == []
    assert rows(estimates.approx_cohort_retention(spark, empty_source)) == []
