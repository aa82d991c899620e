import random
import string
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from patronage.operators import conversion
from patronage.plans import loading
from patronage.schemas import CELL_COLUMNS, RAW_LINES_SCHEMA
from patronage.sources.workbooks import INVOICE_SHEET
from patronage.sources.workspace import Workspace
from tests.shop import as_cells, make_input_df, make_line, make_sheet_row
from tests.support import assert_rows_equal, collect_records, rows, settings

# Each case is (column, cell text, expected parsed value). The malformed inputs are synthetic.
ACCEPTED_CASES = [
    ("quantity", "6.0", 6),
    ("quantity", " +6\t", 6),
    ("quantity", "6.5", 7),
    ("quantity", "-6.5", -7),
    ("quantity", "6.", 6),
    ("quantity", "1E2", 100),
    ("quantity", "0e999", 0),
    ("quantity", "1e-99999999999", 0),
    ("quantity", "-2147483648.4", -(2**31)),
    ("quantity", "0." + "4" + "9" * 60, 0),
    ("quantity", "0" * 60 + "5", 5),
    *[
        ("quantity", text, None)
        for text in (
            "6 pcs",
            "1,200",
            "",
            ".",
            "+-1",
            "1e",
            "0x10",
            "6d",
            "٦",
            "\xa06",
            None,
        )
    ],
    ("unit_price", "2.405", Decimal("2.41")),
    ("unit_price", "-2.405", Decimal("-2.41")),
    ("unit_price", "2.3999999999999999", Decimal("2.40")),
    ("unit_price", "0.005", Decimal("0.01")),
    ("unit_price", "0.004", Decimal(0)),
    ("unit_price", ".75", Decimal("0.75")),
    ("unit_price", "99999999.994", Decimal("99999999.99")),
    *[("unit_price", text, None) for text in ("NaN", "Infinity", "£2.40", "2,40")],
    ("invoice_date", "2011-03-04", datetime(2011, 3, 4)),
    ("invoice_date", " 2012-02-29T10:15\n", datetime(2012, 2, 29, 10, 15)),
    ("invoice_date", "2011-03-27 01:30:59", datetime(2011, 3, 27, 1, 30, 59)),
    ("invoice_date", " ", None),
    ("customer_id", "\t123.0 ", "123"),
    ("customer_id", "1.0.0", "1.0"),
    ("customer_id", "123 .0", "123 "),
    ("customer_id", "nan.0", None),
    ("customer_id", "NaN", "NaN"),
    ("customer_id", " ", ""),
    ("customer_id", " " + "9" * 20 + ".0", "9" * 20),
    ("description", "🎁" * 255, "🎁" * 255),
    ("invoice_no", " C1 ", " C1 "),
]

REJECTED_CASES = [
    *[
        ("invoice_date", text, "bad_date")
        for text in ("2011-02-30", "2011-3-4", "0000-01-01")
    ],
    *[
        ("invoice_date", f"2011-03-04 {time}", "bad_date")
        for time in ("24:00", "10", "10:15:00.5")
    ],
    ("invoice_date", "to follow", "bad_date"),
    ("invoice_date", "40000", "bad_date"),
    ("quantity", "2147483647.5", "number_overflow"),
    ("quantity", "1e99999999999", "number_overflow"),
    ("unit_price", "-99999999.995", "number_overflow"),
    ("description", "x" * 256, "text_too_long"),
    ("country", "x" * 101, "text_too_long"),
    *[
        (column, "9" * 21, "text_too_long")
        for column in ("invoice_no", "stock_code", "customer_id")
    ],
]


def convert_with_overrides(spark, row_overrides: list[dict]) -> conversion.Converted:
    valid_cells = dict(zip(RAW_LINES_SCHEMA.names, as_cells(make_line()), strict=True))
    sheet_rows = [
        make_sheet_row(row_no, list({**valid_cells, **overrides}.values()))
        for row_no, overrides in enumerate(row_overrides, 2)
    ]
    return conversion.convert_worksheets(
        make_input_df(spark, sheet_rows, "worksheet_rows"), [INVOICE_SHEET]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cells_are_parsed_to_typed_values(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        accepted_rows = collect_records(
            convert_with_overrides(
                spark, [{column: text} for column, text, _ in ACCEPTED_CASES]
            ).accepted.orderBy("row_no")
        )
    assert [
        (column, text, row[column])
        for (column, text, _), row in zip(ACCEPTED_CASES, accepted_rows, strict=True)
    ] == ACCEPTED_CASES


def test_invalid_rows_are_rejected_with_raw_cells_preserved(spark):
    result = convert_with_overrides(
        spark, [{column: text} for column, text, _ in REJECTED_CASES]
    )
    cell_column_by_field = dict(zip(RAW_LINES_SCHEMA.names, CELL_COLUMNS, strict=True))
    case_row_pairs = zip(
        REJECTED_CASES, collect_records(result.rejected.orderBy("row_no")), strict=True
    )
    assert [
        (column, row[cell_column_by_field[column]], row["reason"])
        for (column, _, _), row in case_row_pairs
    ] == REJECTED_CASES
    assert result.accepted.isEmpty()


def test_first_matching_rejection_reason_is_reported(spark):
    oversized_values = {"quantity": "1e30", "country": "x" * 101}
    result = convert_with_overrides(
        spark, [{**oversized_values, "invoice_date": "soon"}, oversized_values]
    )
    assert rows(result.rejected.select("row_no", "reason")) == [
        (2, "bad_date"),
        (3, "number_overflow"),
    ]


def reference_parse_number(
    text: str, rounding_unit: str, min_value: str, max_value: str
):
    """Parse text with Python's decimal parser and return the value, the rejection reason, or None if it is not numeric."""
    text = text.strip(string.whitespace)
    if not set(text) <= set("0123456789+-.eE"):
        return None
    try:
        number = Decimal(text)
    except InvalidOperation:
        return None
    value = (
        number.quantize(Decimal(rounding_unit), ROUND_HALF_UP)
        if number.copy_abs() < 10**12
        else number
    )
    return (
        value
        if Decimal(min_value) <= value <= Decimal(max_value)
        else "number_overflow"
    )


def reference_parse_timestamp(text: str):
    text = text.strip(string.whitespace)
    with suppress(ValueError):
        timestamp = datetime.fromisoformat(text).replace(tzinfo=None)
        if len(text) in (10, 16, 19) and str(timestamp).startswith(
            text.replace("T", " ")
        ):
            return timestamp
    return "bad_date" if text else None


def test_parsing_random_text_matches_python_reference(spark):
    rng, cases = random.Random(4), []
    for _ in range(5000):
        number_text = "".join(rng.choices("0004559912.eE+- \t_,d", k=rng.randrange(12)))
        timestamp_chars = list("2012-02-29 23:59:59"[: rng.choice([10, 16, 19])])
        timestamp_chars[rng.randrange(len(timestamp_chars))] = rng.choice(
            [*"0123469T:- Z", "", "00"]
        )
        cases += [
            (
                "quantity",
                number_text,
                reference_parse_number(number_text, "1", "-2147483648", "2147483647"),
            ),
            (
                "unit_price",
                number_text,
                reference_parse_number(
                    number_text, "0.01", "-99999999.99", "99999999.99"
                ),
            ),
            (
                "invoice_date",
                "".join(timestamp_chars),
                reference_parse_timestamp("".join(timestamp_chars)),
            ),
        ]
    converted_rows = collect_records(
        convert_with_overrides(
            spark, [{column: text} for column, text, _ in cases]
        ).rows.orderBy("row_no")
    )
    for (column, text, expected), row in zip(cases, converted_rows, strict=True):
        assert (row["reason"] or row[column]) == expected, (column, text)


def test_load_writes_accepted_and_rejected_rows_to_separate_tables(spark, odd_source):
    workspace = Workspace(spark)
    loaded_df = loading.load_worksheet_rows(spark, odd_source, workspace)
    assert_rows_equal(
        workspace.tables.read("raw_transactions"),
        loaded_df.select(*RAW_LINES_SCHEMA.names),
    )
    assert_rows_equal(
        workspace.tables.read("rejected_rows"), loading.load_rejects(spark, odd_source)
    )


def test_sheet_merge_keeps_max_count_even_for_heavily_duplicated_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(conversion, "COPIES_PER_ROW", 10)
    counts_by_customer = {
        "both": (2, 3),
        "old": (1, 0),
        None: (1, 1),
        "limit": (10, 4),
        "even": (30, 0),
        "mass": (7, 95),
    }
    sheet_dfs = [
        make_input_df(
            spark,
            [
                make_line(customer_id)
                for customer_id, counts in counts_by_customer.items()
                for _ in range(counts[sheet_index])
            ],
        ).withColumn("sheet_name", F.lit(sheet_name))
        for sheet_index, sheet_name in enumerate("ab")
    ]
    merged_df = conversion.merge_overlapping_sheets(
        sheet_dfs[0].union(sheet_dfs[1]), ["a", "b"]
    )
    assert dict(rows(merged_df.groupBy("customer_id").count())) == {
        customer_id: max(counts) for customer_id, counts in counts_by_customer.items()
    }
