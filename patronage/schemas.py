"""Schemas for the input and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(10, 2)
LINE_REVENUE = DecimalType(12, 2)
MONEY = DecimalType(22, 2)


def table(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_line_schema(invoice_date_type: DataType) -> StructType:
    return table(
        invoice_no=TEXT,
        stock_code=TEXT,
        description=TEXT,
        quantity=INT,
        invoice_date=invoice_date_type,
        unit_price=PRICE,
        customer_id=TEXT,
        country=TEXT,
    )


RAW_LINES_SCHEMA = _build_line_schema(TIMESTAMP_NTZ)
CLEANED_LINES_SCHEMA = table(_build_line_schema(DATE), line_revenue=LINE_REVENUE)
INVOICE_TOTALS_SCHEMA = table(
    customer_id=TEXT, invoice_no=TEXT, invoice_date=DATE, line_revenue=MONEY
)
CUSTOMER_TOTALS_SCHEMA = table(
    customer_id=TEXT, last_purchase=DATE, frequency=LONG, monetary_value=MONEY
)
CUSTOMER_METRICS_SCHEMA = table(
    customer_id=TEXT, recency_days=INT, frequency=LONG, monetary_value=MONEY
)
SCORES_SCHEMA = table(
    CUSTOMER_METRICS_SCHEMA,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    rfm_total=INT,
    rfm_code=TEXT,
    segment=TEXT,
)
RETENTION_SCHEMA = table(
    cohort_month=TEXT,
    cohort_index=INT,
    customer_count=LONG,
    retention_pct=DecimalType(5, 2),
)

METRIC_COLUMNS = ("recency_days", "frequency", "monetary_value")

# Spreadsheet columns A to H, which map by position to the fields of RAW_LINES_SCHEMA.
CELL_COLUMNS = tuple(f"cell_{letter}" for letter in "abcdefgh")
SHEET_CELLS_SCHEMA = table(**dict.fromkeys(CELL_COLUMNS, TEXT))

# Maximum length, in code points, of each string column in the raw table.
MAX_TEXT_LENGTHS = {
    "invoice_no": 20,
    "stock_code": 20,
    "description": 255,
    "customer_id": 20,
    "country": 100,
}

INPUT_SCHEMAS = {
    "raw_transactions": RAW_LINES_SCHEMA,
    "invoice_feed": table(
        table(line_id=LONG, posted_at=TIMESTAMP_NTZ), RAW_LINES_SCHEMA
    ),
    "worksheet_rows": table(
        table(book_id=LONG, sheet_name=TEXT, row_no=INT), SHEET_CELLS_SCHEMA
    ),
    "workbook_files": table(
        file_id=LONG, file_name=TEXT, uploaded_at=TIMESTAMP_NTZ, file_bytes=BinaryType()
    ),
    "crm_contacts": table(
        contact_id=LONG,
        customer_id=TEXT,
        opted_in=BOOLEAN,
        crm_tag=TEXT,
        updated_at=TIMESTAMP_NTZ,
    ),
    "cluster_models": table(
        model_id=LONG,
        saved_at=TIMESTAMP_NTZ,
        **{
            f"{metric}_{scaler_param}": DOUBLE
            for metric in ("recency", "frequency", "monetary")
            for scaler_param in ("min", "divisor")
        },
        centres=ArrayType(table(r=DOUBLE, f=DOUBLE, m=DOUBLE)),
    ),
}

# Schema and catalog comment of each table that a run maintains.
STORED_TABLES = {
    "raw_transactions": (
        RAW_LINES_SCHEMA,
        "Invoice lines as loaded: typed, not cleaned",
    ),
    "cleaned_transactions": (
        CLEANED_LINES_SCHEMA,
        "Purchase lines of known home-market customers, with revenue",
    ),
    "rfm_scores": (
        SCORES_SCHEMA,
        "One row per customer: recency, frequency, spend, their scores and the segment",
    ),
    "cohort_retention": (
        RETENTION_SCHEMA,
        "Active customers by first-purchase month and months since",
    ),
}
