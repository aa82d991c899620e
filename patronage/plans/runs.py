"""Resumable end-to-end pipelines, from spreadsheet ingestion to exports."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models import validation
from patronage.models.features import with_scaled_features
from patronage.operators import cohorts, distributions, profiling, segments
from patronage.operators.cleaning import clean_lines
from patronage.operators.conversion import convert_workbooks
from patronage.operators.quantiles import describe_columns
from patronage.operators.scoring import segment_customers
from patronage.plans import stages
from patronage.plans.progress import Stage, run_stages
from patronage.profiles import EXPLORATORY, MAIN, STRICT, Profile
from patronage.schemas import (
    LONG,
    METRIC_COLUMNS,
    RAW_LINES_SCHEMA,
    SCORES_SCHEMA,
    STORED_TABLES,
    TEXT,
    table,
)
from patronage.scratch import materialize
from patronage.session import run_concurrently, create_small_dataframe
from patronage.sources.files import to_absolute_path
from patronage.sources.workbooks import ParsedSheets, read_workbooks
from patronage.sources.workspace import Target, Workspace


class RunStopped(Exception):
    """Raised to interrupt a run deliberately."""


def build_stages(
    workspace: Workspace,
    source: str,
    profile: Profile = MAIN,
    load: Callable[[Workspace, str], DataFrame] = stages.load_workbooks,
    clean: Callable[[Workspace, DataFrame, Profile], DataFrame] = stages.clean,
    clusters: bool = True,
) -> list[Stage]:
    """Build the pipeline stages. Each reads only stored upstream output, so it can run independently."""
    read_table = workspace.stored

    def build_table_stage(
        name: str, output_table: str, write_table: Callable[[], DataFrame]
    ) -> Stage:
        def run() -> int:
            write_table()
            return workspace.row_counts[output_table]

        return Stage(name, run, lambda: read_table(output_table).count())

    def count_cluster_profiles() -> int:
        return workspace.reports.read("cluster_profile").count()

    def count_exported_rows() -> int:
        return stages.summarize_exports(workspace).agg(F.sum("row_count")).first()[0]

    raw_table, cleaned_table, scores_table, retention_table = STORED_TABLES
    pipeline = [
        build_table_stage("load", raw_table, lambda: load(workspace, source)),
        build_table_stage(
            "clean",
            cleaned_table,
            lambda: clean(workspace, read_table(raw_table), profile),
        ),
        build_table_stage(
            "score",
            scores_table,
            lambda: stages.score(workspace, read_table(cleaned_table), profile),
        ),
        build_table_stage(
            "cohorts",
            retention_table,
            lambda: stages.build_cohorts(workspace, read_table(cleaned_table), profile),
        ),
    ]
    if clusters:
        pipeline.append(
            Stage(
                "clusters",
                lambda: stages.write_cluster_reports(workspace, profile).count(),
                count_cluster_profiles,
            )
        )
    return [
        *pipeline,
        Stage("export", lambda: stages.export(workspace, profile), count_exported_rows),
    ]


def full_run(
    spark: SparkSession,
    source: str,
    target: Target = None,
    profile: Profile = MAIN,
    resume: bool = False,
) -> DataFrame:
    """Build the tables, cluster reports and exports from workbooks, and return the exported segment summary.

    With ``resume``, skip the stages completed by the target's last run if it used the same source and profile.
    """
    workspace = Workspace.at(spark, target)
    input_signature = (
        f"workbooks of {to_absolute_path(spark, source)} under {profile!r}"
    )
    stage_counts = run_stages(
        workspace, build_stages(workspace, source, profile), resume, input_signature
    )
    stages.report(workspace, {"stage_counts": stage_counts})
    return stages.read_export(workspace, "segment_summary", profile)


def run_stage(
    spark: SparkSession,
    source: str | None,
    target: Workspace | str,
    stage: str,
    profile: Profile = MAIN,
) -> DataFrame:
    """Run one stage on the target's stored tables: load, clean, score, cohorts, clusters or export.

    Only that stage's output is overwritten, and its input is used as is. Only the load stage requires a source.
    """
    stages_by_name = {
        s.name: s for s in build_stages(Workspace.at(spark, target), source, profile)
    }
    if stage not in stages_by_name:
        raise ValueError(
            f"Unknown stage {stage!r}; expected one of {', '.join(stages_by_name)}"
        )
    if stage == "load" and source is None:
        raise ValueError("The stage 'load' needs a source")
    return create_small_dataframe(
        spark, [(stage, stages_by_name[stage].run())], table(stage=TEXT, row_count=LONG)
    )


def strict_full_run(
    spark: SparkSession,
    source: str,
    target: Target = None,
    profile: Profile = STRICT,
    namespace: str | None = None,
) -> DataFrame:
    """Recreate the catalog tables from worksheet rows and write the exports, using the strict profile.

    The cleaned table is validated before downstream stages run. Returns the exported retention curve.
    """
    file_workspace = Workspace.at(spark, target)
    catalog = file_workspace.catalog(namespace)
    catalog.recreate()
    workspace = Workspace(spark, file_workspace.root, catalog)
    pipeline = build_stages(
        workspace,
        source,
        profile,
        stages.load_worksheet_rows,
        stages.clean_and_validate,
        clusters=False,
    )
    stages.report(workspace, {"stage_counts": run_stages(workspace, pipeline)})
    return stages.read_export(workspace, "avg_retention_curve", profile)


def resume_run(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Simulate a failure during scoring, resume the run, and report which attempt completed each stage.

    The failed attempt leaves an empty score table, as a real mid-write failure would.
    """
    workspace = Workspace.at(spark, target)
    pipeline = build_stages(
        workspace, source, profile, stages.load_worksheet_rows, clusters=False
    )

    def simulate_scoring_failure() -> int:
        workspace.tables.replace(
            "rfm_scores", create_small_dataframe(spark, [], SCORES_SCHEMA)
        )
        raise RunStopped

    failing_pipeline = [
        replace(stage, run=simulate_scoring_failure) if stage.name == "score" else stage
        for stage in pipeline
    ]
    with suppress(RunStopped):
        run_stages(workspace, failing_pipeline)
    return run_stages(workspace, pipeline, resume=True)


def notebook_full_run(
    spark: SparkSession,
    source: str,
    target: Target = None,
    profile: Profile = EXPLORATORY,
) -> DataFrame:
    """Run the exploratory analysis from workbooks to the segment summary, without touching the stored tables.

    The data for each chart and check is written as a report. Returns all four segments, highest tier first.
    """
    workspace = Workspace.at(spark, target)
    loaded = materialize(
        convert_workbooks(ParsedSheets(read_workbooks(spark, source)).rows()).accepted
    )
    raw = loaded.select(*RAW_LINES_SCHEMA.names)

    def write_profiling_reports() -> None:
        reports = {
            "raw_preview": loaded.orderBy("file_id", "row_no").limit(5),
            "raw_overview": profiling.raw_overview(raw, profile),
            "missing_values": profiling.missing_values(raw),
            "amount_statistics": lambda: describe_columns(
                raw, ["quantity", "unit_price"]
            ),
            "monthly_revenue": profiling.aggregate_monthly_revenue(
                profiling.filter_positive_revenue_lines(raw)
            ),
            "cleaning_funnel": profiling.build_cleaning_funnel(raw, profile),
        }
        stages.report(workspace, reports)

    def write_cohort_reports() -> None:
        retention = materialize(
            cohorts.compute_retention(clean_lines(raw, profile), profile)
        )
        reports = {
            "retention_matrix": cohorts.build_heatmap(retention),
            "retention_curve": cohorts.build_retention_curve(retention, profile),
            "first_month_drop": cohorts.first_month_drop(retention, profile),
        }
        stages.report(workspace, reports)

    def write_customer_reports() -> None:
        scores = segment_customers(raw, profile)
        capped_counts = distributions.count_capped_values(scores)
        reports = {
            "metric_statistics": lambda: describe_columns(scores, METRIC_COLUMNS),
            "metric_histograms": lambda: distributions.compute_histograms(scores),
            "kmeans_sweep": lambda: validation.sweep_cluster_counts(
                with_scaled_features(scores)
            ),
            "segment_shares": segments.compute_segment_shares(scores, profile.rounding),
            "segment_scatter": distributions.build_scatter_points(scores),
            "segment_medians": distributions.compute_medians(capped_counts),
            "segment_density": distributions.estimate_densities(capped_counts),
            "segment_summary": segments.with_all_segments(
                segments.summarize_segments(scores, profile.rounding)
            ),
        }
        stages.report(workspace, reports)

    run_concurrently(
        spark, write_profiling_reports, write_cohort_reports, write_customer_reports
    )
    return workspace.reports.read("segment_summary").orderBy("position")
