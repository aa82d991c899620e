"""Convert raw spreadsheet rows into typed invoice lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from patronage.functions import cells
from patronage.schemas import CELL_COLUMNS, PRICE, RAW_LINES_SCHEMA, MAX_TEXT_LENGTHS
from patronage.scratch import materialize

# Maximum number of duplicate lines exploded from a single row.
COPIES_PER_ROW = 10_000


@dataclass(frozen=True)
class Converted:
    """Conversion result holding raw cells, typed columns and a nullable rejection ``reason``."""

    rows: DataFrame
    origin: Sequence[str]

    def pinned(self) -> "Converted":
        """Materialize the result so conversion runs only once. Only rejected rows retain their raw cells."""
        cells_if_rejected = {
            name: F.when(F.col("reason").isNotNull(), F.col(name))
            for name in CELL_COLUMNS
        }
        return Converted(
            materialize(self.rows.withColumns(cells_if_rejected)), self.origin
        )

    @property
    def accepted(self) -> DataFrame:
        """Valid rows, with their origin columns and the eight invoice line columns."""
        return self.rows.filter(F.col("reason").isNull()).select(
            *self.origin, *RAW_LINES_SCHEMA.names
        )

    @property
    def rejected(self) -> DataFrame:
        """Invalid rows, with their origin columns, rejection reason and raw cells."""
        return self.rows.filter(F.col("reason").isNotNull()).select(
            *self.origin, "reason", *CELL_COLUMNS
        )


def convert_rows(rows: DataFrame, origin: Sequence[str]) -> Converted:
    """Map cells to columns by position, cast them and validate them against the raw table schema.

    Non-numeric text in a numeric column loads as null. A row is rejected as ``bad_date``, ``number_overflow``
    or ``text_too_long``, whichever applies first. If a row has a ``serial_epoch``, its timestamp cell is
    read as a serial date (days since that epoch). ``origin`` names the columns that identify a row.
    """
    invoice, stock_code, description, quantity, timestamp, price, customer, country = (
        map(F.col, CELL_COLUMNS)
    )
    if "serial_epoch" in rows.columns:
        epoch = F.col("serial_epoch")
        timestamp = F.coalesce(
            F.when(
                epoch.isNotNull(),
                cells.serial_to_timestamp(timestamp, epoch).cast("string"),
            ),
            timestamp,
        )
    typed_df = rows.withColumns(
        {
            "_quantity": cells.extract_numeric_string(quantity),
            "_moment": timestamp,
            "_price": cells.extract_numeric_string(price),
        }
    ).withColumns(
        {
            "invoice_no": invoice,
            "stock_code": stock_code,
            "description": description,
            "quantity": cells.to_decimal(
                F.col("_quantity"), DecimalType(10, 0)
            ).try_cast("int"),
            "invoice_date": cells.parse_timestamp(F.col("_moment")),
            "unit_price": cells.to_decimal(F.col("_price"), PRICE),
            "customer_id": cells.normalise_customer_id(customer),
            "country": country,
        }
    )
    # The generator blocks predicate pushdown. Without it, selecting the accepted rows would
    # inline the parsing expressions into the filter and parse every cell several times.
    parsed_columns = ["_quantity", "_moment", "_price", *RAW_LINES_SCHEMA.names]
    typed_df = typed_df.select(
        *origin, *CELL_COLUMNS, F.inline(F.array(F.struct(*parsed_columns)))
    )

    def cast_failed(raw_column: str, typed_column: str) -> Column:
        return F.col(raw_column).isNotNull() & F.col(typed_column).isNull()

    is_too_long = F.greatest(
        *[F.length(name) > limit for name, limit in MAX_TEXT_LENGTHS.items()]
    )
    reason = (
        F.when(
            cast_failed("_moment", "invoice_date")
            & (cells.trim_whitespace(F.col("_moment")) != ""),
            "bad_date",
        )
        .when(
            cast_failed("_quantity", "quantity") | cast_failed("_price", "unit_price"),
            "number_overflow",
        )
        .when(is_too_long, "text_too_long")
    )
    return Converted(
        typed_df.select(
            *origin, *CELL_COLUMNS, *RAW_LINES_SCHEMA.names, reason.alias("reason")
        ),
        origin,
    )


def convert_worksheets(
    rows: DataFrame,
    sheet_names: Sequence[str],
    origin: Sequence[str] = ("book_id", "row_no"),
) -> Converted:
    """Convert the rows of the given worksheets, skipping each header row."""
    return convert_rows(
        rows.filter(F.col("sheet_name").isin(*sheet_names) & (F.col("row_no") > 1)),
        origin,
    )


def convert_workbooks(rows: DataFrame) -> Converted:
    """Convert rows extracted from workbook files."""
    return convert_rows(rows, ("file_id", "row_no"))


def merge_overlapping_sheets(
    lines_df: DataFrame, sheet_names: Sequence[str]
) -> DataFrame:
    """Merge lines from sheets with overlapping date ranges, identified by ``sheet_name``.

    Each distinct line is repeated by its maximum count in any one sheet. This deduplicates the
    overlap between sheets while preserving genuine duplicates within a sheet.
    """
    columns = RAW_LINES_SCHEMA.names
    counts_per_sheet = F.array(
        *[F.count_if(F.col("sheet_name") == sheet) for sheet in sheet_names]
    )
    counts_df = lines_df.groupBy(*columns).agg(
        F.array_max(counts_per_sheet).alias("copies")
    )
    copies = F.col("copies")
    # Split heavily duplicated lines into chunks so the explode is distributed across tasks.
    chunks_df = (
        counts_df.filter(copies > COPIES_PER_ROW)
        .withColumn(
            "done", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_ROW)))
        )
        .repartition(*columns, "done")
        .select(
            *columns,
            F.least(copies - F.col("done"), F.lit(COPIES_PER_ROW)).alias("copies"),
        )
    )
    bounded_counts_df = counts_df.filter(copies <= COPIES_PER_ROW).unionByName(
        chunks_df
    )
    return bounded_counts_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), copies))
    ).select(*columns)
