import random
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from io import BytesIO
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from patronage.plans import loading, loading_sql
from patronage.schemas import RAW_LINES_SCHEMA
from patronage.sources.workbooks import (
    INVOICE_SHEET,
    ParsedSheets,
    read_workbooks,
    parse_workbooks,
)
from patronage.sources.workspace import Workspace
from patronage.sources.xlsx import (
    CORRUPT_FILE_ERRORS,
    MissingSheetError,
    parse_chunk_rows,
    iter_sheet_chunks,
)
from patronage.streaming.ingest import stream_load_workbooks
from tests.shop import (
    HEADER,
    as_cells,
    write_input_tables,
    make_input_df,
    make_line,
    make_edge_case_lines,
    make_sheet_row,
    make_sheet_xml,
    make_upload,
    make_workbook,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    inject_write_failure,
    rows,
)

VALID_ROW = as_cells(make_line())
VALID_WORKBOOK = make_workbook(
    {
        "Notes": make_sheet_xml([["memo"]]),
        INVOICE_SHEET: make_sheet_xml([HEADER, VALID_ROW]),
    }
)


def test_parses_all_cell_types(spark, tmp_path):
    shared_strings = "<si><t>C7</t></si><si><r><t>TALL </t></r><r><t>JUG_x000D_</t></r><rPh><t>jug</t></rPh></si><si><t/></si>"
    body = (
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3"><v>85123</v></c><c r="C3" t="s"><v>1</v></c>'
        '<c r="D3"><f>2*3</f><v>6</v></c><c r="E3"><v>40705.472222222219</v></c>'
        '<c r="F3"><v>2.3999999999999999</v></c><c r="G3" t="e"><v>#N/A</v></c>'
        '<c r="H3" t="str"><f>H1</f><v>R&amp;D</v></c><c r="K3" t="e"><v>#REF!</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>2</v></c><c r="B4"/><c r="C4"><v/></c></row>'
        '<row><c><v>9</v></c><c t="b"><v>1</v></c>'
        '<c r="E5" t="d"><v>2011-03-04T10:15:00</v></c><c><v>1E-2</v></c></row>'
        '<row r="6"><c r="E6"><v>40000.999999</v></c></row>'
        '<row r="7"><c r="E7"><v>1e9</v></c></row>'
        '<row r="8"><c r="E8"><v>2958466</v></c></row>'
        '<row r="9"><c r="E9" t="inlineStr"><is><t>40000</t></is></c></row>'
    )
    content = make_workbook(
        {INVOICE_SHEET: make_sheet_xml([HEADER]) + body}, shared_strings
    )
    source = write_input_tables(tmp_path, workbook_files=[make_upload(1, content)])
    workspace = Workspace(spark)
    assert rows(loading.load_workbooks(spark, source, workspace)) == [
        (
            1,
            3,
            "C7",
            "85123",
            "TALL JUG\r",
            6,
            datetime(2011, 6, 11, 11, 20),
            Decimal("2.40"),
            None,
            "R&D",
        ),
        (
            1,
            5,
            "9",
            "TRUE",
            None,
            None,
            datetime(2011, 3, 4, 10, 15),
            Decimal("0.01"),
            None,
            None,
        ),
        (1, 6, None, None, None, None, datetime(2009, 7, 7), None, None, None),
    ]
    assert rows(
        workspace.tables.read("rejected_rows").select("row_no", "reason", "cell_e")
    ) == [
        (7, "bad_date", "1e9"),
        (8, "bad_date", "2958466"),
        (9, "bad_date", "40000"),
    ]


def test_rejects_invalid_files_entirely_without_failing_load(spark, tmp_path):
    def make_invoice_workbook(xml: str) -> bytes:
        return make_workbook({INVOICE_SHEET: xml})

    # The corrupt files are synthetic test data.
    unreadable = ("unreadable", None, None, None)
    header = "|".join(HEADER)
    cases = [
        (VALID_WORKBOOK, ("ok", 8, 1, header)),
        (VALID_WORKBOOK, ("ok", 8, 1, header)),
        (make_invoice_workbook(make_sheet_xml([HEADER])), ("ok", 8, 0, header)),
        (make_invoice_workbook(make_sheet_xml([[], VALID_ROW])), ("ok", 8, 1, "")),
        (b"", unreadable),
        (b"Invoice;Code\n1;2", unreadable),
        (VALID_WORKBOOK[:-40], unreadable),
        (
            make_invoice_workbook(make_sheet_xml([HEADER, VALID_ROW]) + "<row"),
            unreadable,
        ),
        (
            make_invoice_workbook(
                make_sheet_xml([HEADER, VALID_ROW]) + '<row><c t="s"><v>5</v></c></row>'
            ),
            unreadable,
        ),
        (
            make_workbook({INVOICE_SHEET + " ": make_sheet_xml([HEADER, VALID_ROW])}),
            ("missing_sheet", None, None, None),
        ),
        (
            make_invoice_workbook(
                make_sheet_xml([HEADER, VALID_ROW, [*VALID_ROW, "note"]])
            ),
            ("wrong_width", 9, 2, header),
        ),
        (
            make_invoice_workbook(make_sheet_xml([[" a", None, "c "], VALID_ROW[:7]])),
            ("wrong_width", 7, 1, " a|c "),
        ),
        (make_invoice_workbook(""), ("wrong_width", 0, 0, "")),
    ]
    source = write_input_tables(
        tmp_path,
        workbook_files=[
            make_upload(file_id, content) for file_id, (content, _) in enumerate(cases)
        ],
    )
    expected = [
        (file_id, "desk.xlsx", *metadata) for file_id, (_, metadata) in enumerate(cases)
    ]
    workspace = Workspace(spark)
    assert rows(loading.workbook_inventory(spark, source)) == expected
    loaded_df = loading.load_workbooks(spark, source, workspace)
    assert rows(loaded_df.select("file_id", "row_no")) == [(0, 2), (1, 2), (3, 2)]
    assert rows(workspace.tables.read("refused_files")) == [
        metadata[:3] for metadata in expected[4:]
    ]


def test_chunked_parsing_matches_unchunked_parsing(spark, monkeypatch):
    body = [
        as_cells(line) for line in make_edge_case_lines(1500, "2011-01-01", 300, seed=1)
    ]
    xml = make_sheet_xml([HEADER, *[[]] * 9000, *body])
    value_encodings = [
        '<v xml:space="preserve">1</v>',
        "<v>&#49;</v>",
        "<v><![CDATA[1]]></v>",
        "<v a='>'> +1</v>",
    ]
    variants = [
        xml,
        re.sub(r'<row r="\d+">', "<row>", xml),
        re.sub(r'<row r="\d*[1-8]">', "<row>", xml),
        f"{xml}<!--{xml}-->",
        *(
            f'{xml}<row r="20000"><c t="s">{value}</c></row>'
            for value in value_encodings
        ),
        make_sheet_xml([HEADER, *body, [*VALID_ROW, "note"], *body]),
        # Deliberately malformed XML, in the middle and at the end of the sheet.
        xml.replace('<row r="9900">', '<row r="9900"><'),
        xml + "<row>",
    ]
    shared_strings = "<si><t>zero</t></si><si><t>one</t></si>"
    files = [
        make_upload(file_id, make_workbook({INVOICE_SHEET: variant}, shared_strings))
        for file_id, variant in enumerate(variants)
    ]
    workbooks_df = make_input_df(spark, files, "workbook_files")
    unchunked = ParsedSheets(workbooks_df)
    assert [row[2] for row in rows(unchunked.files())] == [
        *["ok"] * 8,
        "wrong_width",
        "unreadable",
        "unreadable",
    ]
    assert (
        rows(unchunked.rows().filter("row_no = 20000").select("cell_a"))
        == [("one",)] * 4
    )
    monkeypatch.setattr("patronage.sources.workbooks.PIECE_BYTES", 50_000)
    for num_partitions in (1, spark.sparkContext.defaultParallelism):
        chunked = ParsedSheets(workbooks_df.repartition(num_partitions))
        assert_rows_equal(chunked.files(), unchunked.files())
        assert_rows_equal(chunked.rows(), unchunked.rows())
        assert_rows_equal(chunked.preview(), unchunked.preview())


def test_supports_1904_date_system(spark, tmp_path):
    xml = make_sheet_xml([HEADER]) + '<row r="2"><c r="E2"><v>39000.5</v></c></row>'
    settings = [
        "",
        '<workbookPr date1904="0"/>',
        '<workbookPr date1904="1"/>',
        '<workbookPr date1904="true"/>',
    ]
    files = [
        make_upload(file_id, make_workbook({INVOICE_SHEET: xml}, settings=setting))
        for file_id, setting in enumerate(settings)
    ]
    loaded_df = loading.load_workbooks(
        spark, write_input_tables(tmp_path, workbook_files=files)
    )
    expected_1900 = datetime(2006, 10, 10, 12)
    expected_1904 = datetime(2010, 10, 11, 12)
    assert rows(loaded_df.select("file_id", "invoice_date")) == [
        (0, expected_1900),
        (1, expected_1900),
        (2, expected_1904),
        (3, expected_1904),
    ]


def test_loads_or_rejects_every_workbook_in_directory_with_single_scan(
    spark, odd_source, tmp_path
):
    def write_workbook(name: str, content: bytes = VALID_WORKBOOK) -> None:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    for name in ("a 100%.xlsx", "_march é.xlsx", "_2011/b.xlsx", "folder.xlsx/c.xlsx"):
        write_workbook(name)
    write_workbook("empty.xlsx", b"")
    source = str(tmp_path)
    workspace = Workspace(spark)
    assert loading.load_workbooks(spark, source, workspace).count() == 4
    assert rows(workspace.tables.read("refused_files").drop("file_id")) == [
        ("empty.xlsx", "unreadable")
    ]
    for source_path in (source, odd_source):
        plan = (
            parse_workbooks(read_workbooks(spark, source_path), INVOICE_SHEET)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert plan.count("FileScan") == 1

    stream_load_workbooks(spark, source, workspace)
    write_workbook("_april.xlsx")
    with inject_write_failure("loaded_files", batch=-2), pytest.raises(
        RuntimeError, match="simulated"
    ):
        stream_load_workbooks(spark, source, workspace)
    line_counts = dict(
        rows(
            stream_load_workbooks(spark, source, workspace).select(
                "file_name", "lines_loaded"
            )
        )
    )
    valid_files = ["a 100%.xlsx", "_march é.xlsx", "_april.xlsx", "b.xlsx", "c.xlsx"]
    assert line_counts == {**dict.fromkeys(valid_files, 1), "empty.xlsx": 0}
    assert (
        workspace.batch_table("raw_transactions", RAW_LINES_SCHEMA).read().count() == 5
    )


def test_chunks_have_bounded_size_and_include_only_referenced_shared_strings():
    row_numbers = range(1, 3000)
    xml = "".join(
        f'<row spans="1:1" r="{row_no}"><c t="s"><v>{row_no - 1}</v></c></row>'
        for row_no in row_numbers
    )
    content = make_workbook(
        {INVOICE_SHEET: xml},
        "".join(f"<si><t>text {row_no}</t></si>" for row_no in row_numbers),
    )
    chunks = list(iter_sheet_chunks(content, INVOICE_SHEET, 10_000))
    actual = [
        (row.number, row.values[1])
        for chunk in chunks
        for row in parse_chunk_rows(chunk.xml, chunk.shared)
    ]
    assert actual == [(row_no, f"text {row_no}") for row_no in row_numbers]
    assert max(len(chunk.xml) for chunk in chunks) < 10_500
    assert sum(len(chunk.shared) for chunk in chunks) == len(row_numbers)


def test_random_corruption_raises_only_handled_errors():
    rng, rejected_count = random.Random(0), 0
    for _ in range(3000):
        content = bytearray(VALID_WORKBOOK)
        content[rng.randrange(len(content))] = rng.randrange(256)
        try:
            for chunk in iter_sheet_chunks(bytes(content), INVOICE_SHEET, 10_000):
                list(parse_chunk_rows(chunk.xml, chunk.shared))
        except (MissingSheetError, *CORRUPT_FILE_ERRORS):
            rejected_count += 1
    assert rejected_count > 1000


def test_preview_contains_first_five_non_empty_rows(spark, tmp_path):
    content = make_workbook(
        {INVOICE_SHEET: make_sheet_xml([HEADER, VALID_ROW, [], *[VALID_ROW] * 7])}
    )
    workspace = Workspace(spark)
    loading.workbook_inventory(
        spark,
        write_input_tables(tmp_path, workbook_files=[make_upload(1, content)]),
        workspace,
    )
    assert [
        row["row_no"] for row in workspace.reports.read("workbook_preview").collect()
    ] == [2, 4, 5, 6, 7]


def test_lines_round_trip_through_workbook_directory(spark, tmp_path):
    lines = [
        {**line, "customer_id": "Ø7"}
        for line in make_edge_case_lines(300, "2011-01-01", 300, seed=1)
        if "" not in line.values()
    ]
    upload_dir = tmp_path / "uploads [new]"
    for name, file_lines in (
        ("a révisé.xlsx", lines[:100]),
        ("march/B.XLSX", lines[100:]),
    ):
        (upload_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (upload_dir / name).write_bytes(
            make_workbook(
                {INVOICE_SHEET: make_sheet_xml([HEADER, *map(as_cells, file_lines)])}
            )
        )
    (upload_dir / "readme.txt").write_text("not a workbook")
    workspace = Workspace(spark)
    loading.load_workbooks(spark, str(upload_dir), workspace)
    reference_source = write_input_tables(tmp_path, raw_transactions=lines)
    assert_matches_sql(
        workspace.tables.read("raw_transactions"),
        "FROM raw_transactions",
        reference_source,
    )
    assert workspace.tables.read("refused_files").isEmpty()


def test_missing_source_fails_without_modifying_raw_table(spark, tmp_path):
    workspace = Workspace(spark)
    loaded_df = loading.load_workbooks(
        spark,
        write_input_tables(
            tmp_path / "good", workbook_files=[make_upload(1, VALID_WORKBOOK)]
        ),
        workspace,
    )
    (tmp_path / "bare").mkdir()
    for name in ("absent", "bare"):
        with pytest.raises(FileNotFoundError, match="No workbooks to load"):
            loading.load_workbooks(spark, str(tmp_path / name), workspace)
    assert_rows_equal(
        workspace.tables.read("raw_transactions"),
        loaded_df.select(*RAW_LINES_SCHEMA.names),
    )


def reference_read_cells(content: bytes) -> dict[tuple[int, str], str]:
    """Return invoice sheet cells keyed by (row number, column letter), handling only what the sample files need."""
    archive = zipfile.ZipFile(BytesIO(content))

    def read_elements(path: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(path)).getElementsByTagName(tag)
            if path in archive.namelist()
            else []
        )

    def extract_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_ids = {
        sheet.getAttribute("name"): sheet.getAttribute("r:id")
        for sheet in read_elements("xl/workbook.xml", "sheet")
    }
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    paths_by_rel_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        extract_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in read_elements(
        f"xl/{paths_by_rel_id.get(sheet_rel_ids.get(INVOICE_SHEET))}", "c"
    ):
        cell_type = cell.getAttribute("t")
        address = cell.getAttribute("r")
        value = extract_text(cell, "v") or extract_text(cell, "t")
        if cell_type == "s":
            value = shared_strings[int(value)]
        elif not cell_type and value and address[0] == "E":
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86_400))
            )
        if value and cell_type != "e":
            cells[int(address[1:]), address[0]] = value
    return cells


def test_sample_workbook_load_matches_reference_reader_and_sql(
    spark, sample_source, tmp_path
):
    expected = []
    for file in pq.read_table(f"{sample_source}/workbook_files.parquet").to_pylist():
        cells = (
            reference_read_cells(file["file_bytes"])
            if zipfile.is_zipfile(BytesIO(file["file_bytes"]))
            else {}
        )
        if max((letter for _, letter in cells), default="") == "H":
            for row_no in {row_no for row_no, _ in cells}:
                expected.append(
                    make_sheet_row(
                        row_no,
                        [cells.get((row_no, column)) for column in "ABCDEFGH"],
                        file["file_id"],
                    )
                )
    assert len(expected) > 1000
    loaded_df = loading.load_workbooks(spark, sample_source).withColumnRenamed(
        "file_id", "book_id"
    )
    assert_matches_sql(
        loaded_df,
        loading_sql.LOADED_WORKSHEET_ROWS,
        write_input_tables(tmp_path, worksheet_rows=expected),
    )
