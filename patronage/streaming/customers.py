"""Streaming jobs that incrementally update customer metrics, segments and cohorts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import cohorts
from patronage.operators.metrics import compute_customer_metrics, with_recency
from patronage.operators.scoring import (
    QUARTILE_SCHEMA,
    collect_quartile_edges,
    compute_quartiles,
    build_threshold_scores,
    with_scores,
)
from patronage.plans.common import get_cleaned_lines
from patronage.profiles import FEED_SNAPSHOT, MAIN, Profile
from patronage.schemas import (
    CUSTOMER_TOTALS_SCHEMA,
    DATE,
    RETENTION_SCHEMA,
    SCORES_SCHEMA,
    TEXT,
    table,
)
from patronage.sources.workspace import Target, Workspace
from patronage.streaming.common import (
    get_or_create_invoice_history,
    read_purchase_stream,
    get_or_create_history_table,
)
from patronage.streaming.runtime import write_stream_updates
from patronage.streaming.state import accumulate_day_sets, compute_running_totals

ACTIVITY_SCHEMA = table(customer_id=TEXT, active_month=DATE)


def stream_rfm_metrics(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Maintain each customer's last purchase date, exact order count and total spend over the feed."""
    workspace = Workspace.at(spark, target)
    output_table = workspace.keyed_table(
        "customer_totals", CUSTOMER_TOTALS_SCHEMA, ["customer_id"]
    )
    write_stream_updates(
        compute_running_totals(read_purchase_stream(spark, source, profile)),
        workspace,
        "rfm_metrics",
        output_table.upsert,
    )
    return output_table.read()


def stream_segment_scoring(
    spark: SparkSession,
    source: str,
    target: Target = None,
    profile: Profile = MAIN,
    today: date = FEED_SNAPSHOT,
) -> DataFrame:
    """Rescore customers as they buy, comparing their combined history and feed metrics to the historical quartiles.

    The quartiles are frozen on the first run, so one customer's purchase never changes another's score.
    """
    workspace = Workspace.at(spark, target)
    history_table = get_or_create_invoice_history(workspace, source, profile)
    quartiles_table = get_or_create_history_table(
        workspace,
        "frozen_quartiles",
        QUARTILE_SCHEMA,
        lambda: compute_quartiles(
            compute_customer_metrics(history_table.read(), profile.snapshot)
        ),
    )
    metrics = with_recency(
        compute_running_totals(
            read_purchase_stream(spark, source, profile), history_table.stream_batch(0)
        ),
        today,
    )
    scores = with_scores(
        metrics,
        build_threshold_scores(collect_quartile_edges(quartiles_table.read())),
        profile,
    )
    output_table = workspace.keyed_table("rfm_scores", SCORES_SCHEMA, ["customer_id"])
    write_stream_updates(scores, workspace, "segment_scoring", output_table.upsert)
    return output_table.read()


def stream_cohort_retention(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Maintain cohort retention over the history and feed, updating it only for customers with a new active month.

    A late-arriving line dated before a customer's first month reassigns all their activity to the earlier cohort.
    Every micro-batch overwrites the stored table that reports and exports read.
    """
    workspace = Workspace.at(spark, target)
    history_table = get_or_create_history_table(
        workspace,
        "history_months",
        ACTIVITY_SCHEMA,
        lambda: cohorts.select_activity(
            get_cleaned_lines(spark, source, profile)
        ).distinct(),
    )
    activity = history_table.stream_batch(0).unionByName(
        cohorts.select_activity(read_purchase_stream(spark, source, profile))
    )
    retention_table = workspace.batch_table("cohort_retention", RETENTION_SCHEMA)

    def update_retention(changes: DataFrame, batch_id: int) -> None:
        deltas = cohorts.compute_cell_deltas(changes)
        retention_table.write(
            cohorts.apply_cell_deltas(
                retention_table.read_latest(before=batch_id), deltas, profile
            ),
            batch_id,
        )
        workspace.store("cohort_retention", retention_table.read_latest(), profile)

    if retention_table.last():
        # Another job may have overwritten the stored table since the last micro-batch.
        workspace.store("cohort_retention", retention_table.read_latest(), profile)
    write_stream_updates(
        accumulate_day_sets(activity, "customer_id", "active_month"),
        workspace,
        "cohort_retention",
        update_retention,
    )
    return retention_table.read_latest()
