"""Shared inputs for the streaming jobs: the cleaned feed and summaries of the historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.operators.cleaning import clean_lines
from patronage.operators.metrics import aggregate_invoice_totals
from patronage.plans.common import get_cleaned_lines
from patronage.profiles import Profile
from patronage.schemas import INVOICE_TOTALS_SCHEMA
from patronage.sources.batches import BatchTable
from patronage.sources.inputs import stream_input
from patronage.sources.workspace import Workspace


def read_purchase_stream(
    spark: SparkSession, source: str, profile: Profile
) -> DataFrame:
    """Read the cleaned feed as a stream, without deduplicating redelivered lines."""
    return clean_lines(stream_input(spark, source, "invoice_feed"), profile)


def get_or_create_history_table(
    workspace: Workspace,
    name: str,
    schema: StructType,
    build_summary: Callable[[], DataFrame],
) -> BatchTable:
    """Return a table whose batch 0 is a summary of the history, building it on the first run only.

    Unioning that batch with the feed as a stream seeds the query's state once, so later micro-batches
    do not need to join with the history.
    """
    history_table = workspace.batch_table(name, schema)
    if history_table.next_batch() == 0:
        history_table.write(build_summary(), 0)
    return history_table


def get_or_create_invoice_history(
    workspace: Workspace, source: str, profile: Profile
) -> BatchTable:
    """Return the history table with one row per customer and invoice. See :func:`get_or_create_history_table`."""

    def build_invoice_totals() -> DataFrame:
        return aggregate_invoice_totals(
            get_cleaned_lines(workspace.spark, source, profile)
        )

    return get_or_create_history_table(
        workspace, "history_invoices", INVOICE_TOTALS_SCHEMA, build_invoice_totals
    )
