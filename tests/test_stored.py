from decimal import Decimal

import pytest

from patronage.plans import (
    incremental,
    loading,
    retention,
    runs,
    segmentation,
    stages,
    stored,
)
from patronage.profiles import STRICT
from patronage.schemas import STORED_TABLES
from patronage.sources.workbooks import INVOICE_SHEET
from patronage.sources.workspace import Workspace
from patronage.streaming.customers import stream_cohort_retention
from patronage.streaming.ingest import stream_load_workbooks
from tests.shop import (
    HEADER,
    as_cells,
    write_input_tables,
    make_line,
    make_feed_line,
    make_sheet_xml,
    make_upload,
    make_workbook,
)
from tests.support import rows


@pytest.fixture(scope="module")
def uploads(tmp_path_factory) -> str:
    lines = [
        make_line("1", "2011-10-01"),
        make_line("1", "2011-11-30", "101"),
        make_line("2", None, description=None),
    ]
    content = make_workbook(
        {INVOICE_SHEET: make_sheet_xml([HEADER, *map(as_cells, lines)])}
    )
    return write_input_tables(
        tmp_path_factory.mktemp("uploads"), workbook_files=[make_upload(1, content)]
    )


@pytest.mark.parametrize("load", [loading.load_workbooks, stream_load_workbooks])
def test_reports_fall_back_to_raw_table_after_load_only(spark, uploads, tmp_path, load):
    target = str(tmp_path)
    load(spark, uploads, target)
    assert rows(segmentation.segment_counts(spark, target)) == [
        ("Champions", 1),
        ("Dormant", 1),
    ]
    retention_df = stored.stored_report(spark, "cohort_retention", target)
    assert rows(retention_df) == [("2011-10", 0, 1, 100), ("2011-10", 1, 1, 100)]
    assert not Workspace(spark, target).tables.has("cleaned_transactions")


def test_each_report_reads_current_contents_of_its_stored_table(spark, uploads):
    workspace = Workspace(spark)
    metrics = {
        row[:3]: row[3]
        for row in rows(stored.stored_table_reports(spark, uploads, workspace))
    }
    assert len(metrics) == 2 + 3 + 2 * 7 + 2 * 3
    assert metrics["monthly_revenue", "2011-11", "revenue"] == Decimal("2.50")
    assert metrics["cleaned_overview", "all", "total_revenue"] == Decimal("7.50")
    assert metrics["segment_summary", "Dormant", "avg_recency"] is None
    assert metrics["retention_curve", "1", "max_retention_pct"] == 100

    for report_name, table_name in zip(
        stored.REPORT_KEY_COLUMNS, STORED_TABLES, strict=True
    ):
        input_files = stored.stored_report(
            spark, report_name, workspace.root
        ).inputFiles()
        assert {path.split("/")[-2] for path in input_files} == {table_name}
    workspace.tables.replace(
        "rfm_scores",
        workspace.stored("rfm_scores").filter("segment = 'Dormant'").checkpoint(),
    )
    assert rows(stored.stored_report(spark, "segment_counts", workspace.root)) == [
        ("Dormant", 1)
    ]
    # A different profile cannot reuse the stored scores, so it recomputes them from the raw table.
    assert rows(
        stored.stored_report(spark, "segment_counts", workspace.root, STRICT)
    ) == [("Champions", 1)]


def test_unknown_names_and_missing_tables_raise_clear_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown report"):
        stored.stored_report(spark, "full_run", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No job has stored"):
        stored.stored_report(spark, "segment_summary", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no complete table raw_transactions"):
        stored.stored_report(spark, "segment_summary", Workspace(spark))
    with pytest.raises(
        FileNotFoundError, match="no complete table cleaned_transactions"
    ):
        runs.run_stage(spark, None, Workspace(spark), "score")
    for stage, message in (("load", "needs a source"), ("polish", "Unknown stage")):
        with pytest.raises(ValueError, match=message):
            runs.run_stage(spark, None, Workspace(spark), stage)


def test_backfill_updates_export_without_reverting_streamed_results(spark, tmp_path):
    feed = [
        make_feed_line(1, "2012-01-05", make_line(day="2011-09-30")),
        make_feed_line(2, "2012-01-05", make_line(day="2012-01-05")),
    ]
    source = write_input_tables(
        tmp_path, raw_transactions=[make_line(day="2011-11-01")], invoice_feed=feed
    )
    workspace = Workspace(spark)

    def export_and_read_retention_keys() -> list[tuple]:
        runs.run_stage(spark, None, workspace.root, "export")
        return [
            row[:2] for row in rows(stages.read_export(workspace, "cohort_retention"))
        ]

    segmentation.rfm_scores(spark, source, workspace)
    retention.cohort_retention(spark, source, workspace)
    incremental.late_line_backfill(spark, source, workspace)
    assert export_and_read_retention_keys() == [("2011-09", 0), ("2011-09", 2)]
    stream_cohort_retention(spark, source, workspace)
    incremental.late_line_backfill(spark, source, workspace)
    assert export_and_read_retention_keys() == [
        ("2011-09", 0),
        ("2011-09", 2),
        ("2011-09", 4),
    ]
    retention.cohort_retention(spark, source, workspace)
    incremental.late_line_backfill(spark, source, workspace)
    assert export_and_read_retention_keys() == [("2011-09", 0), ("2011-09", 2)]


def test_job_supports_same_source_and_target(spark, uploads, tmp_path):
    target = str(tmp_path)
    loading.load_workbooks(spark, uploads, target)
    first_result, second_result = (
        rows(segmentation.rfm_scores(spark, target, target)) for _ in range(2)
    )
    assert first_result == second_result and len(first_result) == 2
