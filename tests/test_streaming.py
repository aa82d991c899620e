import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from time import sleep
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from patronage.plans import common_sql, loading
from patronage.profiles import MAIN
from patronage.sources.inputs import FILES_PER_BATCH_SETTING
from patronage.sources.workspace import Workspace
from patronage.streaming import campaigns, clusters, customers, ingest, results_sql
from patronage.streaming.common import (
    get_or_create_invoice_history,
    read_purchase_stream,
)
from patronage.streaming.runtime import (
    INTERVAL_SETTING,
    STATE_STORE_SETTINGS,
    write_stream_updates,
)
from patronage.streaming.state import to_weighted_changelog, compute_totals_with_deltas
from tests import brute_force
from tests.shop import (
    write_input_tables,
    make_line,
    make_edge_case_tables,
    make_feed_line,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    inject_write_failure,
    rows,
    run_sql,
    settings,
)

INPUT_TABLES = make_edge_case_tables()

# Each case is (streaming job, reference SQL for its final result, last table written by a micro-batch).
STREAM_CASES = [
    (ingest.stream_quality_monitor, results_sql.FEED_QUALITY, "feed_quality"),
    (
        ingest.stream_monthly_revenue,
        results_sql.FEED_MONTHLY_REVENUE,
        "monthly_revenue",
    ),
    (customers.stream_rfm_metrics, results_sql.FEED_CUSTOMER_TOTALS, "customer_totals"),
    (
        customers.stream_segment_scoring,
        results_sql.SCORES_BY_FROZEN_QUARTILES,
        "rfm_scores",
    ),
    (
        customers.stream_cohort_retention,
        results_sql.LIVE_RETENTION_CELLS,
        "cohort_retention",
    ),
    (campaigns.stream_followup_offers, results_sql.FOLLOWUP_OFFERS, "followup_offers"),
    (campaigns.stream_winback_triggers, results_sql.WINBACK_TRIGGERS, "winback_clock"),
]


def run_batches_with_restarts(spark, base_dir, job, last_table: str):
    """Run the job on three overlapping files, one per micro-batch, restarting after a clean stop and a crash.

    The crash is injected after a micro-batch has written all its output but before Spark commits it.
    The last micro-batch also compacts the stored tables.
    """
    feed = sorted(INPUT_TABLES["invoice_feed"], key=lambda row: row["posted_at"])
    target = str(base_dir / "target")
    source = write_input_tables(
        base_dir,
        raw_transactions=INPUT_TABLES["raw_transactions"],
        invoice_feed=feed[200:400],
    )
    with settings(spark, {FILES_PER_BATCH_SETTING: "1"}), patch(
        "patronage.sources.batches.COMPACT_EVERY", 2
    ):
        job(spark, source, target)
        write_input_tables(source, invoice_feed=feed[350:])
        write_input_tables(source, invoice_feed=feed[:250])
        with inject_write_failure(last_table, batch=1, written=True), pytest.raises(
            StreamingQueryException, match="simulated"
        ):
            job(spark, source, target)
        return job(spark, source, target), source


@pytest.mark.parametrize(
    ("job", "sql", "last_table"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_result_is_independent_of_arrival_order_batching_and_restarts(
    spark, tmp_path, job, sql, last_table
):
    result_df, source = run_batches_with_restarts(spark, tmp_path, job, last_table)
    assert_matches_sql(result_df, sql, source)


def test_cleaned_lines_are_appended_exactly_once_across_restarts_and_replay(
    spark, tmp_path
):
    feed = INPUT_TABLES["invoice_feed"]
    target = tmp_path / "target"
    source = write_input_tables(tmp_path, invoice_feed=feed[:400])
    ingest.stream_clean_lines(spark, source, str(target))
    for commit_file in target.glob("checkpoints/clean_lines/commits/*0*"):
        commit_file.unlink()
    write_input_tables(source, invoice_feed=feed[300:] + feed[:1] * 30_000)
    for _ in range(2):
        assert_matches_sql(
            ingest.stream_clean_lines(spark, source, str(target)),
            common_sql.CLEANED_FEED,
            source,
        )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_processes_new_file_with_old_modification_time(spark, tmp_path):
    source = write_input_tables(
        tmp_path, invoice_feed=[make_feed_line(1, "2012-01-01", make_line())]
    )
    workspace = Workspace(spark)
    ingest.stream_monthly_revenue(spark, source, workspace)
    write_input_tables(
        source, invoice_feed=[make_feed_line(2, "2012-01-01", make_line())]
    )
    for path in tmp_path.glob("invoice_feed.parquet/*"):
        os.utime(path, (10**9, 10**9))
    assert rows(ingest.stream_monthly_revenue(spark, source, workspace)) == [
        ("2011-06", 5)
    ]


def test_winback_trigger_fires_on_inactivity_then_is_updated_and_retracted(
    spark, tmp_path
):
    source = write_input_tables(
        tmp_path, raw_transactions=[make_line(day="2011-10-01")]
    )
    trigger = ("1", date(2011, 10, 1), date(2011, 12, 30))
    steps = [
        ("2011-12-30", make_line(None), []),
        ("2011-12-31", make_line(None), [(*trigger, None)]),
        ("2012-01-10", make_line(day="2012-01-10"), [(*trigger, date(2012, 1, 10))]),
        ("2012-01-09", make_line(day="2011-12-31"), [(*trigger, date(2011, 12, 31))]),
        ("2012-01-10", make_line(day="2011-12-30"), []),
    ]
    for line_id, (posted_at, line, expected) in enumerate(steps):
        write_input_tables(
            source, invoice_feed=[make_feed_line(line_id, posted_at, line)]
        )
        assert (
            rows(
                campaigns.stream_winback_triggers(
                    spark, source, str(tmp_path / "target")
                )
            )
            == expected
        )


def test_offer_is_kept_for_day_seven_repurchase_and_retracted_for_day_six(
    spark, tmp_path
):
    returning_customer_line = make_feed_line(0, "2012-02-01", make_line("old"))
    source = write_input_tables(
        tmp_path,
        raw_transactions=[make_line("old", None)],
        invoice_feed=[returning_customer_line],
    )
    # Maps each incoming purchase date to the four stored dates expected afterwards, all as days in January.
    steps = {8: (8, None, 15, 22), 1: (1, 8, 8, 15), 7: (1, 7, None, None)}
    for purchase_day, expected_days in steps.items():
        write_input_tables(
            source,
            invoice_feed=[
                make_feed_line(
                    purchase_day,
                    "2012-02-01",
                    make_line("new", f"2012-01-0{purchase_day}"),
                )
            ],
        )
        offers_df = campaigns.stream_followup_offers(
            spark, source, str(tmp_path / "target")
        )
        assert rows(offers_df) == [
            ("new", *[day and date(2012, 1, day) for day in expected_days])
        ]


def test_streaming_centroids_converge_on_current_metrics(spark, tmp_path):
    result_df, source = run_batches_with_restarts(
        spark, tmp_path, clusters.stream_cluster_update, "cluster_centres"
    )
    initial_metrics, current_metrics = (
        run_sql(sql, source).to_pandas().set_index("customer_id").dropna().astype(float)
        for sql in (
            common_sql.CUSTOMER_METRICS,
            common_sql.customer_metrics_sql(common_sql.HISTORY_AND_FEED),
        )
    )
    points = (
        (current_metrics - initial_metrics.min())
        / (initial_metrics.max() - initial_metrics.min())
    ).to_numpy() * [-1, 1, 1] + [1, 0, 0]
    actual = np.array(rows(result_df))
    sizes = actual[:, 1]
    centroids = actual[:, 2:5]
    drift = actual[:, 5]
    distances = brute_force.pairwise_distances(points, centroids)
    assert sizes.sum() == len(points)
    assert sizes @ centroids == pytest.approx(points.sum(axis=0))
    assert (distances.min(axis=1) ** 2).sum() <= 1.01 * brute_force.run_lloyd_kmeans(
        points, centroids
    )[1]
    assert drift.max() > 0.05


def test_micro_batch_emits_old_and_new_totals_for_affected_customers_only(
    spark, tmp_path
):
    history = [make_line(str(i)) for i in range(50)]
    first_line = make_feed_line(1, "2011-12-12", make_line("1", "2011-12-12", "7"))
    source = write_input_tables(tmp_path, raw_transactions=history)
    workspace = Workspace(spark)
    batches = []
    for feed_batch in (
        [first_line],
        [
            first_line,
            make_feed_line(
                2, "2011-12-13", make_line("1", "2011-12-13", "8", price="1")
            ),
        ],
    ):
        write_input_tables(source, invoice_feed=feed_batch)
        invoices_df = get_or_create_invoice_history(
            workspace, source, MAIN
        ).stream_batch(0)
        totals_df = compute_totals_with_deltas(
            read_purchase_stream(spark, source, MAIN), invoices_df
        )
        write_stream_updates(
            totals_df,
            workspace,
            "totals",
            lambda changes_df, _: batches.append(
                rows(to_weighted_changelog(changes_df))
            ),
        )
    assert batches[1] == [
        ("1", date(2011, 12, 12), 2, 5, -1),
        ("1", date(2011, 12, 13), 3, 6, 1),
    ]


def test_streaming_workbook_load_matches_batch_load(spark, odd_source, tmp_path):
    files = INPUT_TABLES["workbook_files"]
    stream_workspace = Workspace(spark)
    batch_workspace = Workspace(spark)
    source = write_input_tables(tmp_path, workbook_files=files[3:])
    ingest.stream_load_workbooks(spark, source, stream_workspace)
    write_input_tables(source, workbook_files=files[:3])
    with inject_write_failure("loaded_files", batch=1), pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        ingest.stream_load_workbooks(spark, source, stream_workspace)
    actual = rows(ingest.stream_load_workbooks(spark, source, stream_workspace))
    lines_df = loading.load_workbooks(spark, odd_source, batch_workspace)
    rejected_df = batch_workspace.tables.read("rejected_rows")
    assert_rows_equal(
        stream_workspace.batch_table(
            "raw_transactions", ingest.LOADED_LINES_SCHEMA
        ).read(),
        lines_df,
    )
    assert_rows_equal(
        stream_workspace.batch_table(
            "rejected_rows", ingest.REJECTED_ROWS_SCHEMA
        ).read(),
        rejected_df,
    )
    outputs = (batch_workspace.tables.read("refused_files"), lines_df, rejected_df)
    refused_ids, loaded_ids, rejected_ids = (
        [row[0] for row in rows(df)] for df in outputs
    )
    assert actual == [
        (n, "desk.xlsx", n in refused_ids, loaded_ids.count(n), rejected_ids.count(n))
        for n in range(len(files))
    ]


def test_stream_ingests_workbooks_added_to_directory(spark, tmp_path):
    workspace = Workspace(spark)
    for expected_count, name in enumerate(["a.xlsx", "b.xlsx"], 1):
        (tmp_path / name).write_bytes(INPUT_TABLES["workbook_files"][1]["file_bytes"])
        result_df = ingest.stream_load_workbooks(spark, str(tmp_path), workspace)
        assert result_df.where("lines_loaded > 0").count() == expected_count


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    source = write_input_tables(
        tmp_path, invoice_feed=[make_feed_line(1, "2012-01-01", make_line())]
    )
    with settings(
        spark, {INTERVAL_SETTING: "100 milliseconds"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(ingest.stream_monthly_revenue, spark, source)
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_input_tables(
                source, invoice_feed=[make_feed_line(2, "2012-01-02", make_line())]
            )
            sleep(0.5)
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows(future.result()) == [("2011-06", 5)]
