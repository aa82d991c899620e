"""Input loaders shared by most jobs.

A source is a directory of input tables or the target of an earlier job. When reading from a target, tables
stored with a matching profile are reused, and the rest are derived from the nearest available upstream table.
"""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import cohorts
from patronage.operators.cleaning import clean_lines
from patronage.operators.metrics import compute_customer_metrics
from patronage.operators.scoring import score_purchases
from patronage.profiles import Profile
from patronage.schemas import CUSTOMER_METRICS_SCHEMA, RAW_LINES_SCHEMA
from patronage.sources.files import exists
from patronage.sources.inputs import get_input_path, read_input
from patronage.sources.workspace import Source, Workspace


def get_raw_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the typed raw invoice lines, using the streaming table if the target was only loaded by a stream."""
    if (workspace := _find_source_workspace(spark, source)) is None:
        return read_input(spark, source, "raw_transactions")
    streaming_table = workspace.batch_table("raw_transactions", RAW_LINES_SCHEMA)
    if not workspace.tables.has("raw_transactions") and streaming_table.batches():
        return streaming_table.read()
    return workspace.stored("raw_transactions")


def get_cleaned_lines(
    spark: SparkSession, source: Source, profile: Profile
) -> DataFrame:
    """Return the cleaned invoice lines."""
    stored_df = _read_stored_table(spark, source, "cleaned_transactions", profile)
    return (
        clean_lines(get_raw_lines(spark, source), profile)
        if stored_df is None
        else stored_df
    )


def get_customer_metrics(
    spark: SparkSession, source: Source, profile: Profile
) -> DataFrame:
    """Return recency, frequency and monetary value per customer."""
    if (
        stored_df := _read_stored_table(spark, source, "rfm_scores", profile)
    ) is not None:
        return stored_df.select(*CUSTOMER_METRICS_SCHEMA.names)
    return compute_customer_metrics(
        get_cleaned_lines(spark, source, profile), profile.snapshot
    )


def get_customer_scores(
    spark: SparkSession, source: Source, profile: Profile
) -> DataFrame:
    """Return metrics, scores and segment per customer. The data is stored or materialized, so reuse is cheap."""
    stored_df = _read_stored_table(spark, source, "rfm_scores", profile)
    return (
        score_purchases(get_cleaned_lines(spark, source, profile), profile)
        if stored_df is None
        else stored_df
    )


def get_retention_cells(
    spark: SparkSession, source: Source, profile: Profile
) -> DataFrame:
    """Return the active customer count and retention rate by cohort and month index."""
    stored_df = _read_stored_table(spark, source, "cohort_retention", profile)
    return (
        cohorts.compute_retention(get_cleaned_lines(spark, source, profile), profile)
        if stored_df is None
        else stored_df
    )


def _find_source_workspace(spark: SparkSession, source: Source) -> Workspace | None:
    has_input = not isinstance(source, Workspace) and exists(
        spark, get_input_path(source, "raw_transactions")
    )
    return None if has_input else Workspace.existing(spark, source)


def _read_stored_table(
    spark: SparkSession, source: Source, table_name: str, profile: Profile
) -> DataFrame | None:
    workspace = _find_source_workspace(spark, source)
    return (
        workspace.tables.read(table_name)
        if workspace and workspace.holds(table_name, profile)
        else None
    )
