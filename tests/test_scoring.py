from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage import EXPLORATORY, MAIN, STRICT
from patronage.operators import segments
from patronage.operators.cleaning import clean_lines
from patronage.operators.metrics import (
    compute_customer_metrics,
    customer_totals,
    compute_metrics_as_of,
    aggregate_totals_by_view,
)
from patronage.operators.ranking import with_rank
from patronage.operators.scoring import (
    frequency_sort_keys,
    score_customers,
    segment_customers,
)
from patronage.plans import segmentation
from patronage.plans.common import get_raw_lines
from patronage.schemas import CUSTOMER_METRICS_SCHEMA
from patronage.session import create_small_dataframe
from patronage.sources.workspace import Workspace
from tests.shop import make_input_df, make_line
from tests.support import NO_BROADCAST_SETTINGS, assert_rows_equal, rows, settings

# With nine customers, quartiles need no interpolation. Fields: ID, metrics, and expected RFM code per profile.
NINE_CUSTOMERS = [
    ("1", 1, 9, 900, "444", "444", "444"),
    ("2", 10, 5, 500, "444", "444", "444"),
    ("3", 20, 2, 300, "433", "443", "433"),
    ("4", 30, 1, 400, "313", "334", "313"),
    ("5", 40, 1, 200, "312", "333", "312"),
    ("6", 50, 1, 100, "222", "232", "212"),
    ("7", 60, 1, 50, "221", "232", "221"),
    ("8", 70, 1, 20, "131", "131", "121"),
    ("10", 80, 1, 10, "111", "131", "131"),
]


def make_metrics_df(spark, customers):
    return create_small_dataframe(
        spark,
        [(*row[:3], Decimal(row[3])) for row in customers],
        CUSTOMER_METRICS_SCHEMA,
    )


@pytest.mark.parametrize(
    ("profile", "column"), [(MAIN, 4), (STRICT, 5), (EXPLORATORY, 6)]
)
def test_profiles_differ_on_quartile_boundaries_and_ties(spark, profile, column):
    scores_df = score_customers(make_metrics_df(spark, NINE_CUSTOMERS), profile)
    assert dict(rows(scores_df.select("customer_id", "rfm_code"))) == {
        row[0]: row[column] for row in NINE_CUSTOMERS
    }


def test_tier_thresholds_are_configurable(spark):
    scores_df = score_customers(
        make_metrics_df(spark, NINE_CUSTOMERS), replace(MAIN, tier_floors=(12, 10, 6))
    )
    assert rows(segments.segment_counts(scores_df)) == [
        ("At-Risk", 3),
        ("Champions", 2),
        ("Dormant", 3),
        ("Loyal", 1),
    ]


def test_tied_customers_are_split_at_rank_quartiles(spark):
    customers_df = make_metrics_df(
        spark,
        [
            (f"{index:02d}", size, 1, 5)
            for size in range(1, 41)
            for index in range(size)
        ],
    )
    scores_df = score_customers(
        customers_df.withColumn("size", F.col("recency_days")), by=["size"]
    )
    scores_by_size = {}
    for size, _, score in rows(scores_df.select("size", "customer_id", "f_score")):
        scores_by_size.setdefault(size, []).append(score)
    assert (scores_by_size[1], scores_by_size[6], scores_by_size[7]) == (
        [1],
        [1, 1, 2, 3, 4, 4],
        [1, 1, 2, 2, 3, 4, 4],
    )
    for size in range(2, 41):
        assert scores_by_size[size] == [
            max(1, -(-4 * position // (size - 1))) for position in range(size)
        ]


def test_ranks_are_consecutive_when_large_tie_spans_partitions(spark):
    customers_df = spark.range(0, 30_000, 1, 5).select(
        (F.col("id") % 10 == 0).alias("busy"), F.col("id").cast("string")
    )
    with settings(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.shuffle.partitions": "37"}
    ):
        ranked_df = with_rank(customers_df, ["busy", "id"])
        assert [rank for _, _, rank in rows(ranked_df)] == list(range(1, 30_001))
        assert (
            ranked_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 2000
        )


def test_numeric_id_order_handles_any_length_and_sorts_non_numeric_ids_last(spark):
    ids = [
        "0",
        "00",
        "007",
        "7",
        "9",
        "10",
        "9" * 50,
        "1" + "0" * 50,
        "",
        "-1",
        "1\n",
        "7.0",
        "٣",
    ]
    ranked_df = with_rank(
        make_metrics_df(
            spark, [(customer_id, 1, 1, 1) for customer_id in reversed(ids)]
        ),
        frequency_sort_keys(EXPLORATORY),
    )
    assert [
        customer_id for _, customer_id in rows(ranked_df.select("rank", "customer_id"))
    ] == ids


@pytest.mark.parametrize(
    ("profile", "expected"), [(MAIN, [1, 1, 0, None]), (EXPLORATORY, [0, 1, -1, None])]
)
def test_recency_counts_calendar_days_or_whole_elapsed_days(spark, profile, expected):
    timestamps = ["2011-12-09 12:50", "2011-12-09 00:00", "2011-12-10 00:01", None]
    scores_df = segment_customers(
        make_input_df(
            spark, [make_line(str(index), ts) for index, ts in enumerate(timestamps)]
        ),
        profile,
    )
    assert [
        days for _, days in rows(scores_df.select("customer_id", "recency_days"))
    ] == expected


@pytest.mark.parametrize("profile", [MAIN, EXPLORATORY], ids=["dates", "timestamps"])
def test_multi_snapshot_metrics_match_individual_snapshots(spark, odd_source, profile):
    lines_df = clean_lines(get_raw_lines(spark, odd_source), profile)
    snapshots = [
        date(2011, 5, 17),
        date(2009, 1, 1),
        date(2011, 5, 18),
        date(2011, 11, 1),
    ]
    combined_df = compute_metrics_as_of(lines_df, snapshots)
    for snapshot in snapshots:
        expected_df = compute_customer_metrics(
            lines_df.filter(F.col("invoice_date") < snapshot), snapshot
        )
        assert_rows_equal(
            combined_df.filter(F.col("snapshot") == snapshot).drop("snapshot"),
            expected_df,
        )


def test_overlapping_view_totals_match_individual_views(spark, odd_source):
    lines_df = clean_lines(get_raw_lines(spark, odd_source))
    views = {
        "all": F.lit(True),
        "dear": F.col("unit_price") > 5,
        "summer": F.month("invoice_date").between(6, 8),
    }
    combined_df = aggregate_totals_by_view(lines_df, views)
    for name, predicate in views.items():
        assert_rows_equal(
            combined_df.filter(F.col("view") == name).drop("view"),
            customer_totals(lines_df.filter(predicate)),
        )


def test_scoring_job_writes_both_tables_and_reports_largest_segment_first(
    spark, odd_source
):
    workspace = Workspace(spark)
    scores_df = segmentation.rfm_scores(spark, odd_source, workspace)
    lines_df = workspace.tables.read("cleaned_transactions")
    assert rows(scores_df.agg(F.sum("monetary_value"))) == rows(
        lines_df.agg(F.sum("line_revenue"))
    )
    segment_sizes = [
        row["customers"] for row in workspace.reports.read("segment_counts").collect()
    ]
    assert segment_sizes == sorted(segment_sizes, reverse=True)
    assert sum(segment_sizes) == workspace.tables.read("rfm_scores").count()


def test_unknown_segment_raises_value_error(spark):
    with pytest.raises(ValueError, match="Unknown segment"):
        segments.filter_by_segment(make_metrics_df(spark, NINE_CUSTOMERS), "VIP")
