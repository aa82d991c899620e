"""Jobs that use a target's stored tables without rereading the source or rerunning pipeline stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from patronage.operators.joins import union_by_name
from patronage.plans import (
    clustering,
    distributions,
    estimates,
    forecasts,
    incremental,
    quality,
    retention,
    runs,
    segmentation,
    stages,
)
from patronage.plans.common import get_cleaned_lines
from patronage.plans.registry import jobs_of, parameters
from patronage.profiles import MAIN, Profile
from patronage.schemas import MONEY, RETENTION_SCHEMA, STORED_TABLES
from patronage.scratch import materialize
from patronage.session import run_concurrently
from patronage.sources.workspace import Target, Workspace
from patronage.streaming.customers import stream_cohort_retention

# Maps each of a target's summary reports to the key column that identifies its rows.
REPORT_KEY_COLUMNS = {
    "monthly_revenue": "invoice_month",
    "cleaned_overview": None,
    "segment_summary": "segment",
    "retention_curve": "months_since_acquisition",
}


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that require only raw lines, cleaned lines, scores or retention, keyed by name."""
    excluded_jobs = (
        retention.two_year_retention,
        clustering.assign_saved_clusters,
        clustering.place_recent_customers,
    )
    jobs = jobs_of(
        quality,
        segmentation,
        distributions,
        retention,
        clustering,
        forecasts,
        estimates,
    )
    return {name: job for name, job in jobs.items() if job not in excluded_jobs}


def stored_report(
    spark: SparkSession,
    name: str,
    target: Workspace | str,
    profile: Profile | None = None,
) -> DataFrame:
    """Run one of the :func:`reports` on a target's stored tables without modifying them.

    Reads the furthest downstream table that supports the report, preferring scores or retention to lines.
    Falls back to the raw table if only the load stage has run.
    """
    if name not in reports():
        raise ValueError(
            f"Unknown report {name!r}; expected one of {', '.join(reports())}"
        )
    if (workspace := Workspace.existing(spark, target)) is None:
        raise FileNotFoundError(f"No job has stored any table at {target}")
    job = reports()[name]
    return job(
        spark,
        workspace,
        **({"profile": profile} if profile and "profile" in parameters(job) else {}),
    )


def stored_table_reports(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Build the four stored tables from workbooks and return the summary measures of one report per table.

    The result has one row per report, row key and measure, so runs can be compared value by value.
    """
    workspace = Workspace.at(spark, target)
    for stage in runs.build_stages(workspace, source, profile)[: len(STORED_TABLES)]:
        stage.run()
    return union_by_name(
        _unpivot_report(name, stored_report(spark, name, workspace, profile), key)
        for name, key in REPORT_KEY_COLUMNS.items()
    )


def refresh_dashboard(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Export the dashboard after the historical load, after backfilling late lines, and after the full feed.

    Each edition overwrites the previous files from the stored scores and retention, without reading invoice lines.
    Returns the retention cells of the initial, backfilled and refreshed editions, read back from the files.
    """
    workspace = Workspace.at(spark, target)
    lines = workspace.store(
        "cleaned_transactions", get_cleaned_lines(spark, source, profile), profile
    )
    run_concurrently(
        spark,
        lambda: stages.score(workspace, lines, profile),
        lambda: stages.build_cohorts(workspace, lines, profile),
    )
    initial = _publish_dashboard(workspace, "initial", profile)
    incremental.late_line_backfill(spark, source, workspace, profile)
    backfilled = _publish_dashboard(workspace, "backfilled", profile)
    stream_cohort_retention(spark, source, workspace, profile)
    incremental.weekly_rfm_refresh(spark, source, workspace, profile)
    return union_by_name(
        [initial, backfilled, _publish_dashboard(workspace, "refreshed", profile)]
    )


def _unpivot_report(name: str, report: DataFrame, key: str | None) -> DataFrame:
    measures = [
        field.name
        for field in report.schema
        if field.name != key and isinstance(field.dataType, NumericType)
    ]
    id_columns = F.lit(name).alias("report"), (
        F.col(key).cast("string") if key else F.lit("all")
    ).alias("row_key")
    wide_df = report.select(
        *id_columns, *(F.col(measure).cast(MONEY) for measure in measures)
    )
    return wide_df.unpivot(["report", "row_key"], measures, "measure", "value")


def _publish_dashboard(
    workspace: Workspace, edition: str, profile: Profile
) -> DataFrame:
    """Export the stored tables and read them back, checkpointing because the next edition overwrites the files."""
    stages.export(workspace, profile)
    members, summary, retention_cells, curve = (
        stages.read_export(workspace, name, profile)
        for name in stages.EXPORT_CONTROL_COLUMNS
    )
    revenue = summary.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY)
    ).scalar()
    return materialize(
        retention_cells.join(
            curve, F.col("cohort_index") == F.col("months_since_acquisition")
        ).select(
            F.lit(edition).alias("edition"),
            *RETENTION_SCHEMA.names,
            "avg_retention_pct",
            members.agg(F.count("*")).scalar().alias("exported_customers"),
            revenue.alias("exported_revenue"),
        )
    )
