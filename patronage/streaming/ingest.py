"""Streaming jobs that ingest invoice lines and monitor data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import profiling
from patronage.operators.cleaning import cleaning_outcome
from patronage.operators.conversion import convert_workbooks
from patronage.profiles import MAIN, Profile
from patronage.schemas import (
    CLEANED_LINES_SCHEMA,
    INT,
    LONG,
    RAW_LINES_SCHEMA,
    SHEET_CELLS_SCHEMA,
    TEXT,
    table,
)
from patronage.sources.inputs import stream_input
from patronage.sources.workbooks import (
    INVOICE_SHEET,
    ParsedSheets,
    read_skipped_workbooks,
    stream_workbooks,
)
from patronage.sources.workspace import Target, Workspace
from patronage.streaming.common import read_purchase_stream
from patronage.streaming.runtime import write_stream_updates, run
from patronage.streaming.state import unseen

LOADED_LINES_SCHEMA = table(table(file_id=LONG, row_no=INT), RAW_LINES_SCHEMA)
REJECTED_ROWS_SCHEMA = table(
    table(file_id=LONG, row_no=INT, reason=TEXT), SHEET_CELLS_SCHEMA
)
LOADED_FILES_SCHEMA = table(
    file_id=LONG, file_name=TEXT, status=TEXT, lines_loaded=LONG, lines_rejected=LONG
)


def stream_load_workbooks(
    spark: SparkSession, source: str, target: Target = None, sheet: str = INVOICE_SHEET
) -> DataFrame:
    """Append each incoming workbook's lines to the live raw table, exactly once.

    Invalid files and rows are quarantined without failing the stream. Returns one row per file: whether
    the file was rejected, and its loaded and rejected line counts.
    """
    workspace = Workspace.at(spark, target)
    lines_table = workspace.batch_table("raw_transactions", LOADED_LINES_SCHEMA)
    rejects_table = workspace.batch_table("rejected_rows", REJECTED_ROWS_SCHEMA)
    files_table = workspace.batch_table("loaded_files", LOADED_FILES_SCHEMA)

    def load_batch(workbooks: DataFrame, batch_id: int) -> None:
        sheets = ParsedSheets(workbooks, sheet)
        converted = convert_workbooks(sheets.rows()).pinned()
        loaded_counts = (
            lines_table.write(converted.accepted, batch_id)
            .groupBy("file_id")
            .agg(F.count("*").alias("lines_loaded"))
        )
        rejected_counts = (
            rejects_table.write(converted.rejected, batch_id)
            .groupBy("file_id")
            .agg(F.count("*").alias("lines_rejected"))
        )
        files_table.write(
            sheets.files()
            .join(loaded_counts, "file_id", "left")
            .join(rejected_counts, "file_id", "left")
            .fillna(0),
            batch_id,
        )

    def load_skipped_workbooks() -> None:
        # These batch IDs count down from -1 to avoid colliding with the stream's batch IDs.
        skipped = read_skipped_workbooks(
            spark, source, known=files_table.read(before=0)
        )
        if not skipped.isEmpty():
            load_batch(skipped, min(files_table.batches(before=0), default=0) - 1)

    run(
        stream_workbooks(spark, source).writeStream.foreachBatch(load_batch),
        workspace,
        "load_workbooks",
        load_skipped_workbooks,
    )
    is_rejected = (F.col("status") != "ok").alias("refused")
    return files_table.read().select(
        "file_id", "file_name", is_rejected, "lines_loaded", "lines_rejected"
    )


def stream_clean_lines(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Append the feed's purchase lines to the live cleaned table, deduplicated by ``line_id``."""
    workspace = Workspace.at(spark, target)
    lines = unseen(
        read_purchase_stream(spark, source, profile).select(
            "line_id", *CLEANED_LINES_SCHEMA.names
        ),
        "line_id",
    )
    path = workspace.live_path("cleaned_transactions")
    run(
        lines.writeStream.format("parquet").option("path", path),
        workspace,
        "clean_lines",
    )
    return spark.read.schema(lines.schema).parquet(path)


def stream_quality_monitor(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Count distinct lines, redeliveries and backdated lines per posting date and cleaning outcome."""
    workspace = Workspace.at(spark, target)
    deliveries = stream_input(spark, source, "invoice_feed").select(
        "line_id",
        F.to_date("posted_at").alias("posted_day"),
        cleaning_outcome(profile).alias("outcome"),
        (F.to_date("invoice_date") < F.to_date("posted_at")).alias("is_backdated"),
    )
    # Union all deliveries with the deduplicated lines, flagged "is_first", to count both in one aggregation.
    is_first = F.col("is_first")
    counts = (
        deliveries.withColumn("is_first", F.lit(False))
        .unionByName(unseen(deliveries, "line_id").withColumn("is_first", F.lit(True)))
        .groupBy("posted_day", "outcome")
        .agg(
            F.count_if(is_first).alias("line_count"),
            (F.count_if(~is_first) - F.count_if(is_first)).alias("redelivered"),
            F.count_if(is_first & F.col("is_backdated")).alias("backdated"),
        )
    )
    output_table = workspace.keyed_table(
        "feed_quality", counts.schema, ["posted_day", "outcome"]
    )
    write_stream_updates(counts, workspace, "quality_monitor", output_table.upsert)
    return output_table.read()


def stream_monthly_revenue(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Maintain monthly revenue over the uncleaned feed. Late-arriving lines update their invoice month."""
    workspace = Workspace.at(spark, target)
    deliveries = profiling.filter_positive_revenue_lines(
        stream_input(spark, source, "invoice_feed")
    )
    lines = unseen(
        deliveries.select("line_id", "invoice_date", "quantity", "unit_price"),
        "line_id",
    )
    revenue = profiling.aggregate_monthly_revenue(lines)
    output_table = workspace.keyed_table(
        "monthly_revenue", revenue.schema, ["invoice_month"]
    )
    write_stream_updates(revenue, workspace, "monthly_revenue", output_table.upsert)
    return output_table.read()
