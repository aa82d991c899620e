"""Builders for small test input tables. All customers, products and files are synthetic."""

import random
import uuid
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.schemas import CELL_COLUMNS, INPUT_SCHEMAS, RAW_LINES_SCHEMA
from patronage.sources.workbooks import INVOICE_SHEET, PREVIOUS_SHEET

HEADER = ["Invoice", "Code", "Text", "Qty", "Date", "Price", "Account", "Country"]
EDGE_CASE_IDS = [
    "",
    " ",
    "7 ",
    " 7",
    "007",
    "7.0",
    "9" * 45,
    "WEB-7",
    "web-7",
    "Ø7",
    "～",
    "🎁",
]
EDGE_CASE_IDS += ['a,"b"', "a\r\nb", "a\\", "#7"]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_line(
    customer="1", day="2011-06-01 12:00", invoice="100", price="2.50", **overrides
) -> dict:
    """Build a valid purchase line with optional field overrides."""
    return {
        "invoice_no": invoice,
        "stock_code": "500",
        "description": "BLUE MUG",
        "quantity": 1,
        "invoice_date": datetime.fromisoformat(day) if isinstance(day, str) else day,
        "unit_price": None if price is None else Decimal(price),
        "customer_id": customer,
        "country": "United Kingdom",
        **overrides,
    }


def make_feed_line(line_id: int, posted_at: str, content: dict) -> dict:
    return {
        "line_id": line_id,
        "posted_at": datetime.fromisoformat(posted_at),
        **content,
    }


def make_upload(file_id: int, content: bytes, file_name: str = "desk.xlsx") -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "uploaded_at": datetime(2011, 12, 10),
        "file_bytes": content,
    }


def make_saved_model(model_id: int, day: int, **overrides) -> dict:
    """Build a valid cluster model with optional field overrides. Two of its default centroids are identical."""
    centroids = [
        dict(zip("rfm", coords, strict=True))
        for coords in ((0.9, 0.5, 0.5), (0.5, 0.0, 0.0), (0.5, 0.0, 0.0))
    ]
    scaling = {
        "recency_min": 1.0,
        "recency_divisor": 370.0,
        "frequency_min": 1.0,
        "frequency_divisor": 9.0,
    }
    scaling |= {"monetary_min": 0.5, "monetary_divisor": 2000.0}
    return {
        "model_id": model_id,
        "saved_at": datetime(2011, 12, day),
        **scaling,
        "centres": centroids,
        **overrides,
    }


def make_sheet_row(
    row_no: int, cells: list, book_id: int = 1, sheet_name: str = INVOICE_SHEET
) -> dict:
    return {
        "book_id": book_id,
        "sheet_name": sheet_name,
        "row_no": row_no,
        **dict(zip(CELL_COLUMNS, cells, strict=True)),
    }


def as_cells(content: dict) -> list:
    return [
        None if content[column] is None else str(content[column])
        for column in RAW_LINES_SCHEMA.names
    ]


def make_input_df(
    spark: SparkSession, content: list[dict], table_name: str = "raw_transactions"
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(content, to_arrow_schema(INPUT_SCHEMAS[table_name])),
        INPUT_SCHEMAS[table_name],
    )


def write_input_tables(source_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table and return the source directory."""
    for table_name, records in tables.items():
        table_dir = Path(source_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores hidden files, so write to one and rename it to keep running streams from reading a partial file.
        temp_path = table_dir / ".arriving"
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[table_name])),
            temp_path,
        )
        temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(source_dir)


def make_sheet_xml(content: list[list]) -> str:
    """Serialize rows to worksheet XML with every value as an inline string."""
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
            for letter, value in zip("ABCDEFGHI", cells, strict=False)
            if value is not None
        )
        + "</row>"
        for row_no, cells in enumerate(content, 1)
    )


def make_workbook(
    sheets: dict[str, str], shared_strings: str = "", settings: str = ""
) -> bytes:
    """Build an .xlsx file from each sheet's row XML. Worksheet files are numbered in reverse sheet order."""

    def build_relationships_xml(*relationships: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(relationships)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'

    paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        )
        workbook_xml = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{settings}<sheets>{sheet_entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        parts = [
            *[("worksheet", path) for path in paths],
            ("sharedStrings", "/xl/strings.xml"),
        ]
        archive.writestr("xl/_rels/workbook.xml.rels", build_relationships_xml(*parts))
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        for path, xml in zip(paths, sheets.values(), strict=True):
            archive.writestr(
                f"xl/{path}",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{xml}</sheetData></worksheet>',
            )
    return buffer.getvalue()


def make_edge_case_lines(
    count: int, start_date: str, num_days: int, seed: int
) -> list[dict]:
    """Generate lines with dirty values, duplicates, many ties, and one hot customer key holding about a third of the rows."""
    rng = random.Random(seed)
    dirty_values = {
        "invoice_no": [None, "", "C1", "c1", " C1"],
        "stock_code": [None, "M", "m", "POST", "POST ", "D", "DOT", "BANK CHARGES"],
        "description": [None, "", "Latest mug", "TEST", "teſt", 'MUG, "TALL"\n'],
        "quantity": [None, 0, -2, 40_000],
        "invoice_date": [None],
        "unit_price": [None, Decimal(0), Decimal("-1.25")],
        "customer_id": [None],
        "country": [None, "", "UK", "France", "France", "United Kingdom "],
    }
    lines = []
    while len(lines) < count:
        customer_id = rng.choices(
            [
                "7",
                rng.choice(EDGE_CASE_IDS),
                str(rng.randrange(count // 4) + seed * 40),
            ],
            [3, 1, 5],
        )[0]
        invoice_date = datetime.fromisoformat(start_date) + timedelta(
            rng.randrange(num_days), hours=rng.choice([0, 2, 12, 23])
        )
        line = make_line(
            customer_id,
            invoice_date,
            str(rng.randrange(60)),
            rng.choice(["0.01", "2.50", "2.50", "10", "999.99"]),
        )
        line.update(
            {
                column: rng.choice(values)
                for column, values in dirty_values.items()
                if rng.random() < 0.06
            }
        )
        if rng.random() < 0.04:
            line.update(invoice_no="C9", quantity=-3)
        lines += [line] * rng.choices([1, 2, 3], [20, 2, 1])[0]
    return lines


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables with the edge cases their data contracts allow."""
    rng = random.Random(0)
    history = make_edge_case_lines(900, "2010-09-01", 480, seed=0)
    history += [
        make_line("undated", None),
        make_line("unnumbered", invoice=None),
        make_line("alone", country="Åland"),
    ]
    history += [
        make_line("refunded", invoice="C5", quantity=-1),
        make_line(quantity=-2, price="-3"),
    ]
    feed = [
        make_feed_line(
            line_id,
            str(datetime(2011, 12, 10) + timedelta(rng.randrange(182), hours=9)),
            line,
        )
        for line_id, line in enumerate(
            [
                *make_edge_case_lines(500, "2011-08-01", 330, seed=4),
                make_line("undated", "2012-01-05"),
            ]
        )
    ]
    feed += rng.choices(feed, k=60)
    rng.shuffle(feed)
    cell_rows = [
        as_cells(line) for line in make_edge_case_lines(400, "2010-06-01", 550, seed=2)
    ]
    dirty_cell_values = {
        3: ["6.5", " +6 ", "1e2", "a few", "3e10"],
        4: ["2011-02-30", " ", "2011-03-04T10:15"],
        5: ["2.405", ".75", "NaN"],
        6: ["7.0", "nan"],
    }
    for row in cell_rows:
        for column_index, values in dirty_cell_values.items():
            if rng.random() < 0.05:
                row[column_index] = rng.choice(values)
    sheets = [
        (1, PREVIOUS_SHEET, cell_rows[:150]),
        (1, INVOICE_SHEET, cell_rows[120:250]),
        (2, INVOICE_SHEET, cell_rows[250:]),
        (2, "Notes", cell_rows[:5]),
    ]
    files = [
        make_workbook({sheet_name: make_sheet_xml([HEADER, *sheet_rows])})
        for _, sheet_name, sheet_rows in sheets
    ]
    # Add one duplicate and two deliberately corrupt files.
    files += [files[1], files[1][:900], b""]
    invalid_model_overrides = [
        {"centres": centroids}
        for centroids in (None, [], [None], [{"r": 0.0, "f": None, "m": 0.0}])
    ]
    invalid_model_overrides += [
        {"monetary_divisor": divisor}
        for divisor in (0.0, -1.0, None, float("nan"), float("inf"))
    ]
    customer_ids = [None, "nobody", *EDGE_CASE_IDS, *["7"] * 80, *map(str, range(150))]
    return {
        "raw_transactions": history,
        "invoice_feed": feed,
        "worksheet_rows": [
            make_sheet_row(row_no, row, book_id, sheet_name)
            for book_id, sheet_name, sheet_rows in sheets
            for row_no, row in enumerate([HEADER, *sheet_rows], 1)
        ],
        "workbook_files": [
            make_upload(file_id, file_bytes) for file_id, file_bytes in enumerate(files)
        ],
        "cluster_models": [
            *(
                make_saved_model(model_id, day)
                for model_id, day in ((9, 1), (1, 2), (2, 2))
            ),
            *(
                make_saved_model(10 + index, 3, **overrides)
                for index, overrides in enumerate(invalid_model_overrides)
            ),
        ],
        "crm_contacts": [
            {
                "contact_id": contact_id,
                "customer_id": rng.choice(customer_ids),
                "opted_in": rng.choice([True, True, False, None]),
                "crm_tag": rng.choice(
                    [None, "", "Loyal", "loyal", "At-Risk", "Champions"]
                ),
                "updated_at": rng.choice([None, datetime(2011, 3, 27, 1, 30)]),
            }
            for contact_id in range(240)
        ],
    }
