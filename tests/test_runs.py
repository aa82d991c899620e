from dataclasses import replace

import pytest

from patronage.plans import (
    common_sql,
    loading,
    quality_sql,
    retention_sql,
    runs,
    segmentation_sql,
    stages,
)
from patronage.plans.progress import Stage, run_stages
from patronage.profiles import MAIN
from patronage.schemas import RAW_LINES_SCHEMA, STORED_TABLES
from patronage.sources.workspace import Workspace
from tests.shop import write_input_tables
from tests.support import assert_matches_sql, collect_records, rows


@pytest.fixture(scope="module")
def loaded_source(spark, odd_source, tmp_path_factory):
    """Return a source whose raw table contains the lines loaded from the edge-case workbooks."""
    lines = collect_records(
        loading.load_workbooks(spark, odd_source).select(*RAW_LINES_SCHEMA.names)
    )
    return write_input_tables(tmp_path_factory.mktemp("loaded"), raw_transactions=lines)


def read_workspace_outputs(workspace: Workspace) -> dict:
    tables = {name: rows(workspace.tables.read(name)) for name in STORED_TABLES}
    return {
        **tables,
        **{
            f"{name}.csv": rows(workspace.exports.read_text(name))
            for name in stages.EXPORT_CONTROL_COLUMNS
        },
    }


def test_full_run_matches_sql_and_stages_are_idempotent(
    spark, odd_source, loaded_source
):
    workspace = Workspace(spark)
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    assert_matches_sql(
        runs.full_run(spark, odd_source, workspace),
        segmentation_sql.SEGMENT_SUMMARY,
        loaded_source,
    )
    assert get_job_count() - initial_job_count < 120
    assert_matches_sql(
        workspace.tables.read("rfm_scores"), common_sql.CUSTOMER_SCORES, loaded_source
    )
    assert_matches_sql(
        workspace.tables.read("cohort_retention"),
        common_sql.RETENTION_CELLS,
        loaded_source,
    )
    assert workspace.reports.read("kmeans_sweep").count() == sum(range(2, 9))
    initial_outputs = read_workspace_outputs(workspace)
    counts = dict(
        rows(workspace.reports.read("stage_counts").select("stage", "row_count"))
    )
    assert (counts["load"], counts["clusters"]) == (
        len(initial_outputs["raw_transactions"]),
        4,
    )
    assert counts == {
        stage.name: stage.count() for stage in runs.build_stages(workspace, odd_source)
    }
    for stage in ("load", "clean", "score", "cohorts", "export"):
        assert rows(runs.run_stage(spark, odd_source, workspace.root, stage)) == [
            (stage, counts[stage])
        ]
    assert read_workspace_outputs(workspace) == initial_outputs


def test_strict_run_is_idempotent(spark, odd_source):
    base_workspace = Workspace(spark)
    workspace = Workspace(spark, base_workspace.root, base_workspace.catalog())
    outputs = []
    for _ in range(2):
        runs.strict_full_run(spark, odd_source, base_workspace.root)
        outputs.append(read_workspace_outputs(workspace))
    assert outputs[0] == outputs[1]
    assert all(outputs[0].values())


def test_resumed_run_matches_uninterrupted_run(spark, odd_source):
    resumed = Workspace(spark)
    uninterrupted = Workspace(spark)
    runs.resume_run(spark, odd_source, resumed)
    run_stages(
        uninterrupted,
        runs.build_stages(
            uninterrupted, odd_source, load=stages.load_worksheet_rows, clusters=False
        ),
    )
    assert read_workspace_outputs(resumed) == read_workspace_outputs(uninterrupted)


class StageRecorder:
    """Run three stub stages and record which ones execute."""

    def __init__(self, spark):
        self.workspace = Workspace(spark)
        self.counts = dict.fromkeys("abc", 1)

    def attempt(self, resume: bool, failing: str = "", inputs: str = "") -> str:
        execution_log = []

        def run(name: str) -> int:
            execution_log.append(name)
            if name == failing:
                raise runs.RunStopped
            return self.counts[name]

        stub_stages = [
            Stage(
                name, lambda name=name: run(name), lambda name=name: self.counts[name]
            )
            for name in "abc"
        ]
        try:
            run_stages(self.workspace, stub_stages, resume, inputs)
        except runs.RunStopped:
            execution_log.append("!")
        return "".join(execution_log)


def test_resume_ignores_stale_stage_completions_from_older_run(spark):
    recorder = StageRecorder(spark)
    attempts = [
        recorder.attempt(True),
        recorder.attempt(False, failing="b"),
        recorder.attempt(True),
        recorder.attempt(True),
    ]
    assert attempts == ["abc", "ab!", "bc", ""]


def test_resume_reruns_all_stages_when_source_or_profile_changes(spark, monkeypatch):
    recorder = StageRecorder(spark)
    captured_inputs = []

    def capture_inputs(workspace, pipeline_stages, resume, inputs):
        captured_inputs.append(inputs)
        raise runs.RunStopped

    monkeypatch.setattr(runs, "run_stages", capture_inputs)
    for source, profile in (
        ("a", MAIN),
        ("a/", MAIN),
        ("b", MAIN),
        ("b", replace(MAIN, country="France")),
    ):
        with pytest.raises(runs.RunStopped):
            runs.full_run(spark, source, recorder.workspace, profile, resume=True)
    assert [recorder.attempt(True, inputs=inputs) for inputs in captured_inputs] == [
        "abc",
        "",
        "abc",
        "abc",
    ]


def test_resume_reruns_stage_and_downstream_stages_on_row_count_mismatch(spark):
    recorder = StageRecorder(spark)
    recorder.attempt(False)
    recorder.counts["a"] = 0
    assert [recorder.attempt(True, failing="b"), recorder.attempt(True)] == [
        "ab!",
        "bc",
    ]


def test_exploratory_run_writes_all_reports_and_no_stage_tables(
    spark, odd_source, loaded_source, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    summary_sql = segmentation_sql.SEGMENT_SUMMARY.replace(
        common_sql.CUSTOMER_SCORES, segmentation_sql.EXPLORATORY_SCORES
    )
    expected_sql = f"FROM ({common_sql.SEGMENT_POSITIONS}) LEFT JOIN ({summary_sql}) USING (segment)"
    assert_matches_sql(
        runs.notebook_full_run(spark, odd_source, workspace),
        expected_sql,
        loaded_source,
    )
    sql_by_report = {
        "raw_overview": quality_sql.RAW_OVERVIEW,
        "missing_values": quality_sql.MISSING_VALUES,
        "monthly_revenue": quality_sql.MONTHLY_REVENUE,
        "retention_curve": retention_sql.EXPLORATORY_RETENTION_CURVE,
    }
    for name, sql in sql_by_report.items():
        assert_matches_sql(workspace.reports.read(name), sql, loaded_source)
    assert len(workspace.reports.written()) == 17
    assert not any(
        workspace.reports.read(name).isEmpty() for name in workspace.reports.written()
    )
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == ["reports"]


def test_runs_return_empty_results_for_empty_input(spark, empty_source):
    assert rows(runs.full_run(spark, empty_source)) == []
    assert [row[2:] for row in rows(runs.notebook_full_run(spark, empty_source))] == [
        (None,) * 7
    ] * 4
