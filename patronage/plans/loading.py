"""Jobs that ingest invoice lines into the raw table."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.conversion import convert_worksheets
from patronage.operators.joins import union_by_name
from patronage.plans import stages
from patronage.plans.common import get_raw_lines
from patronage.schemas import STORED_TABLES
from patronage.sources.inputs import read_input
from patronage.sources.stores import describe_table
from patronage.sources.workbooks import INVOICE_SHEET, ParsedSheets, read_workbooks
from patronage.sources.workspace import Target, Workspace


def create_schema(
    spark: SparkSession,
    source: str,
    target: Target = None,
    namespace: str | None = None,
) -> DataFrame:
    """Recreate the four stored tables in a catalog namespace and populate the raw table.

    Returns the resulting catalog schema as one row per table column, with the table's row count.
    """
    catalog = Workspace.at(spark, target).catalog(namespace)
    raw_lines = get_raw_lines(spark, source)
    catalog.recreate()
    catalog.replace("raw_transactions", raw_lines)
    return union_by_name(describe_table(catalog, name) for name in STORED_TABLES)


def load_workbooks(
    spark: SparkSession, source: str, target: Target = None, sheet: str = INVOICE_SHEET
) -> DataFrame:
    """Overwrite the raw table with the invoice sheet of every workbook.

    ``source`` contains either the upload table or .xlsx files. Files that are unreadable, lack the sheet
    or do not have exactly eight columns are written to ``refused_files``, and invalid rows to
    ``rejected_rows``. Returns the loaded lines with their source file and row number.
    """
    return stages.load_workbooks(Workspace.at(spark, target), source, sheet)


def load_worksheet_rows(
    spark: SparkSession, source: str, target: Target = None, sheet: str = INVOICE_SHEET
) -> DataFrame:
    """Cast one sheet's text cells to the raw schema and overwrite the raw table.

    Invalid rows are written to ``rejected_rows``. Returns the loaded lines with their workbook id and row number.
    """
    return stages.load_worksheet_rows(Workspace.at(spark, target), source, sheet)


def load_rejects(
    spark: SparkSession, source: str, target: Target = None, sheet: str = INVOICE_SHEET
) -> DataFrame:
    """Overwrite the quarantine table with the worksheet rows that fail validation and their rejection reasons."""
    converted = convert_worksheets(read_input(spark, source, "worksheet_rows"), [sheet])
    return Workspace.at(spark, target).folders.replace(
        "rejected_rows", converted.rejected
    )


def workbook_inventory(
    spark: SparkSession,
    source: str,
    target: Target = None,
    sheet: str = INVOICE_SHEET,
    preview_rows: int = 5,
) -> DataFrame:
    """Return each workbook's status, column count, row count and header for inspection before loading.

    The first rows of each sheet are written to the ``workbook_preview`` report.
    """
    sheets = ParsedSheets(read_workbooks(spark, source), sheet)
    stages.report(
        Workspace.at(spark, target), {"workbook_preview": sheets.preview(preview_rows)}
    )
    return sheets.files()
