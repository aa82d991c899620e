from datetime import date

import pytest

from patronage.plans import incremental
from patronage.plans.incremental_sql import BACKFILLED_RETENTION, REFRESHED_SCORES
from patronage.sources.workspace import Workspace
from tests.shop import (
    write_input_tables,
    make_line,
    make_edge_case_tables,
    make_feed_line,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    inject_write_failure,
    rows,
    settings,
)


def test_weekly_refresh_is_independent_of_batching_and_does_not_reread_history(
    spark, odd_source, tmp_path
):
    target = str(tmp_path / "target")
    feed_only = write_input_tables(
        tmp_path, invoice_feed=make_edge_case_tables()["invoice_feed"]
    )
    incremental.weekly_rfm_refresh(
        spark, odd_source, target, refreshes=1, until=date(2012, 1, 4)
    )
    for refreshes in (3, 1):
        # Simulate a new session, which starts with an empty catalog and may use different settings.
        spark.sql(
            f"DROP NAMESPACE {Workspace(spark, target).catalog().namespace} CASCADE"
        )
        with settings(
            spark, {**NO_BROADCAST_SETTINGS, "spark.sql.shuffle.partitions": "3"}
        ):
            scores_df = incremental.weekly_rfm_refresh(
                spark, feed_only, target, refreshes=refreshes
            )
        assert_matches_sql(scores_df, REFRESHED_SCORES, odd_source)


def test_weekly_refresh_defers_incomplete_week(spark, tmp_path):
    feed = [
        make_feed_line(1, "2011-12-18 23:59", make_line(day="2011-12-18")),
        make_feed_line(2, "2011-12-19", make_line(day="2011-12-19")),
    ]
    source = write_input_tables(
        tmp_path, raw_transactions=[make_line()], invoice_feed=feed
    )
    target = str(tmp_path / "target")

    def refresh_totals(until: date) -> list[tuple]:
        scores_df = incremental.weekly_rfm_refresh(spark, source, target, until=until)
        return rows(scores_df.select("frequency", "monetary_value"))

    assert refresh_totals(date(2011, 12, 21)) == [(1, 5)]
    write_input_tables(
        source,
        invoice_feed=[
            make_feed_line(3, "2011-12-24", make_line(invoice="200", price="1"))
        ],
    )
    assert refresh_totals(date(2011, 12, 26)) == [(2, 8.5)]


def test_weekly_refresh_counts_late_line_once_and_has_no_wall_clock_cutoff(
    spark, tmp_path
):
    feed = [
        make_feed_line(1, "2011-12-13", make_line(invoice="101")),
        make_feed_line(2, "2999-01-01", make_line(customer="2")),
    ]
    source = write_input_tables(
        tmp_path, raw_transactions=[make_line()], invoice_feed=feed
    )
    target = str(tmp_path / "target")
    incremental.weekly_rfm_refresh(spark, source, target, refreshes=1)
    late_line = make_feed_line(3, "2011-12-14", make_line(invoice="102", price="100"))
    for _ in range(2):
        write_input_tables(source, invoice_feed=[late_line, feed[0]])
        scores_df = incremental.weekly_rfm_refresh(spark, source, target)
        assert rows(scores_df.select("customer_id", "frequency", "monetary_value")) == [
            ("1", 3, 105),
            ("2", 1, 2.5),
        ]
    assert_matches_sql(scores_df, REFRESHED_SCORES, source)


def test_weekly_refresh_retry_is_idempotent_after_failure_to_record_applied_weeks(
    spark, odd_source, tmp_path
):
    with inject_write_failure("weeks_applied", batch=1), pytest.raises(
        RuntimeError, match="simulated"
    ):
        incremental.weekly_rfm_refresh(spark, odd_source, str(tmp_path))
    scores_df = incremental.weekly_rfm_refresh(
        spark, odd_source, str(tmp_path), refreshes=1
    )
    assert_matches_sql(scores_df, REFRESHED_SCORES, odd_source)


def test_late_line_moves_customer_to_earlier_cohort(spark, tmp_path):
    late_line = make_feed_line(1, "2012-01-05", make_line(day="2011-09-30"))
    feed = [
        late_line,
        late_line,
        {**late_line, "line_id": 2},
        make_feed_line(3, "2012-01-05", make_line(day="2011-12-10")),
    ]
    source = write_input_tables(
        tmp_path, raw_transactions=[make_line(day="2011-11-01")], invoice_feed=feed
    )
    assert rows(incremental.late_line_backfill(spark, source)) == [
        ("2011-09", 0, 0, 1, 100, 2),
        ("2011-09", 2, 0, 1, 100, 0),
        ("2011-11", 0, 1, 0, None, 0),
    ]


def test_backfill_stores_late_lines_exactly_once_across_runs_and_retries(
    spark, tmp_path
):
    tables = make_edge_case_tables()
    target = str(tmp_path / "target")
    source = write_input_tables(
        tmp_path,
        raw_transactions=tables["raw_transactions"],
        invoice_feed=tables["invoice_feed"][:300],
    )
    incremental.late_line_backfill(spark, source, target)
    write_input_tables(source, invoice_feed=tables["invoice_feed"][200:])
    with inject_write_failure("closed_retention", batch=2), pytest.raises(
        RuntimeError, match="simulated"
    ):
        incremental.late_line_backfill(spark, source, target)
    for _ in range(2):
        assert_matches_sql(
            incremental.late_line_backfill(spark, source, target),
            BACKFILLED_RETENTION,
            source,
        )
