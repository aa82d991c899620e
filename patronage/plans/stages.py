"""Reusable pipeline stages. Each stores its table, writes its reports and returns the stored data."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models import kmeans, validation
from patronage.models.clusters import NUM_CLUSTERS
from patronage.models.features import distinct_points, with_scaled_features
from patronage.models.passes import checkpoint_and_cache
from patronage.operators import cohorts, profiling, segments
from patronage.operators.cleaning import clean_lines
from patronage.operators.conversion import (
    Converted,
    convert_workbooks,
    convert_worksheets,
)
from patronage.operators.joins import union_by_name
from patronage.operators.scoring import score_purchases
from patronage.profiles import MAIN, Profile
from patronage.schemas import RAW_LINES_SCHEMA
from patronage.session import run_concurrently, observe_row_count
from patronage.sources.inputs import read_input
from patronage.sources.stores import confirm_row_count
from patronage.sources.workbooks import INVOICE_SHEET, ParsedSheets, read_workbooks
from patronage.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Maps each dashboard export to the column that is summed for its control total.
EXPORT_CONTROL_COLUMNS = {
    "rfm_segments": "monetary_value",
    "segment_summary": "total_revenue",
    "cohort_retention": "customer_count",
    "avg_retention_curve": "avg_retention_pct",
}


def report(
    workspace: Workspace, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
) -> None:
    """Write reports concurrently. A report that is expensive to plan can be passed as a callable."""

    def write_report(
        name: str, df_or_factory: DataFrame | Callable[[], DataFrame]
    ) -> None:
        workspace.reports.replace(
            name,
            df_or_factory if isinstance(df_or_factory, DataFrame) else df_or_factory(),
        )
        log.info("Wrote report %s/%s", workspace.reports.root, name)

    run_concurrently(
        workspace.spark,
        *[
            partial(write_report, name, df_or_factory)
            for name, df_or_factory in tables.items()
        ],
    )


def load_workbooks(
    workspace: Workspace, source: str, sheet: str = INVOICE_SHEET
) -> DataFrame:
    """Load workbooks into the raw table, quarantining rejected files and rows with a reason."""
    sheets = ParsedSheets(read_workbooks(workspace.spark, source), sheet)
    workspace.folders.replace("refused_files", sheets.refused())
    return _store_raw(workspace, convert_workbooks(sheets.rows()))


def load_worksheet_rows(
    workspace: Workspace, source: str, sheet: str = INVOICE_SHEET
) -> DataFrame:
    """Load worksheet text into the raw table, quarantining rejected rows with a reason."""
    worksheet_rows = read_input(workspace.spark, source, "worksheet_rows")
    return _store_raw(workspace, convert_worksheets(worksheet_rows, [sheet]))


def clean(workspace: Workspace, raw: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Overwrite the cleaned table and report the remaining line and customer counts."""
    lines = workspace.store("cleaned_transactions", clean_lines(raw, profile), profile)
    counts = lines.agg(
        F.lit(raw.count()).cast("long").alias("raw_lines"),
        F.count("*").alias("cleaned_lines"),
        F.count_distinct("customer_id").alias("customers"),
    )
    report(workspace, {"cleaning_counts": counts})
    return lines


def clean_and_validate(
    workspace: Workspace, raw: DataFrame, profile: Profile = MAIN
) -> DataFrame:
    """Overwrite and summarize the cleaned table, raising if any stored line fails a basic data quality check."""
    lines = workspace.store("cleaned_transactions", clean_lines(raw, profile), profile)
    checks = profiling.count_rule_violations(
        {"raw_transactions": raw, "cleaned_transactions": lines}
    )
    report(
        workspace,
        {
            "quality_checks": checks,
            "cleaned_overview": profiling.cleaned_overview(lines),
        },
    )
    violation_counts = (
        workspace.reports.read("quality_checks")
        .filter(F.col("source") == "cleaned_transactions")
        .first()
    )
    if any(violation_counts[name] for name in profiling.VIOLATION_COLUMNS):
        raise RuntimeError(
            f"The cleaned table failed validation: {violation_counts.asDict()}"
        )
    return lines


def score(workspace: Workspace, lines: DataFrame, profile: Profile = MAIN) -> DataFrame:
    """Overwrite the score table and report the customer count or revenue per segment."""
    scores = workspace.store("rfm_scores", score_purchases(lines, profile), profile)
    if profile.summary_by_revenue:
        report(
            workspace,
            {
                "segment_revenue": segments.build_revenue_report(
                    scores, profile.rounding
                )
            },
        )
    else:
        report(workspace, {"segment_counts": segments.segment_counts(scores)})
    return scores


def build_cohorts(
    workspace: Workspace, lines: DataFrame, profile: Profile = MAIN
) -> DataFrame:
    """Overwrite the retention table and report its shape, a preview and mean retention per cohort index."""
    retention = _to_single_partition(
        workspace.store(
            "cohort_retention", cohorts.compute_retention(lines, profile), profile
        )
    )
    reports = {
        "retention_shape": cohorts.first_month_drop(retention, profile),
        "retention_preview": cohorts.preview(retention),
        "retention_first_year": cohorts.first_year_mean_retention(retention),
        "retention_by_index": cohorts.mean_retention_by_index(retention),
    }
    report(workspace, reports)
    return retention


def write_cluster_reports(workspace: Workspace, profile: Profile = MAIN) -> DataFrame:
    """Write the k-means sweep, segment shares and four-cluster profile from the stored scores."""
    scores = workspace.stored("rfm_scores")
    customers = with_scaled_features(scores)
    with checkpoint_and_cache(distinct_points(customers)) as points:
        models_by_k = kmeans.fit(points, validation.SWEEP_KS)
        sweep_metrics = validation.evaluate_clusterings(points, models_by_k)
    selected_metrics = sweep_metrics.filter(F.col("k") == NUM_CLUSTERS).select(
        "cluster", "inertia", "silhouette"
    )
    clustered = kmeans.assign(customers, models_by_k[NUM_CLUSTERS].centres)
    reports = {
        "kmeans_sweep": validation.filter_feasible_k(sweep_metrics),
        "cluster_profile": validation.cluster_profile(clustered).join(
            selected_metrics, "cluster"
        ),
        "segment_shares": segments.compute_segment_shares(scores, profile.rounding),
    }
    report(workspace, reports)
    return workspace.reports.read("cluster_profile")


def export(workspace: Workspace, profile: Profile = MAIN) -> int:
    """Overwrite the four CSV exports from the stored score and retention tables, and return the total row count."""
    write_actions = [
        partial(workspace.exports.replace, name, df, sort_keys)
        for name, (df, sort_keys) in _build_export_contents(workspace, profile).items()
    ]
    return sum(run_concurrently(workspace.spark, *write_actions))


def summarize_exports(workspace: Workspace) -> DataFrame:
    """Read back each export and return its header, row count and control total."""
    read_actions = [
        partial(workspace.exports.receipt, name, column)
        for name, column in EXPORT_CONTROL_COLUMNS.items()
    ]
    return union_by_name(run_concurrently(workspace.spark, *read_actions))


def read_export(workspace: Workspace, name: str, profile: Profile = MAIN) -> DataFrame:
    """Read one of the four CSV exports using the schema of the DataFrame it was written from."""
    df, _ = _build_export_contents(workspace, profile)[name]
    return workspace.exports.read(name, df.schema)


def _build_export_contents(
    workspace: Workspace, profile: Profile
) -> dict[str, tuple[DataFrame, list]]:
    """Return the DataFrame and sort keys for each export."""
    scores = workspace.stored("rfm_scores")
    retention = _to_single_partition(workspace.stored("cohort_retention"))
    if profile.summary_by_revenue:
        summary = segments.build_revenue_report(scores, profile.rounding)
        sort_keys = [F.desc("total_revenue"), "segment"]
    else:
        summary = segments.summarize_segments(scores, profile.rounding)
        sort_keys = ["segment"]
    return {
        "rfm_segments": (scores, ["segment", F.desc("monetary_value"), "customer_id"]),
        "segment_summary": (_to_single_partition(summary), sort_keys),
        "cohort_retention": (retention, list(cohorts.CELL_KEYS)),
        "avg_retention_curve": (
            cohorts.build_retention_curve(retention, profile),
            ["months_since_acquisition"],
        ),
    }


def _to_single_partition(small_df: DataFrame) -> DataFrame:
    """Coalesce a small table (one row per segment or month pair) so it can be grouped and sorted without a shuffle."""
    return small_df.coalesce(1)


def _store_raw(workspace: Workspace, converted: Converted) -> DataFrame:
    converted = converted.pinned()
    lines, get_accepted_count = observe_row_count(
        converted.accepted.select(*RAW_LINES_SCHEMA.names)
    )
    rejected_rows, get_rejected_count = observe_row_count(converted.rejected)
    stored_lines, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.tables.replace("raw_transactions", lines),
        lambda: workspace.folders.replace("rejected_rows", rejected_rows),
    )
    workspace.row_counts["raw_transactions"] = confirm_row_count(
        "raw_transactions", stored_lines, get_accepted_count()
    )
    log.info(
        "Loaded %d lines into raw_transactions and rejected %d",
        get_accepted_count(),
        get_rejected_count(),
    )
    return converted.accepted
