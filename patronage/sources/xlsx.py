"""Extract the cells of one .xlsx sheet inside a Spark task. Type casting and validation are left to Spark."""

import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from io import BytesIO
from typing import IO, NamedTuple
from xml.etree import ElementTree

# Exceptions raised by a corrupt archive or malformed XML.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_DEFAULT_WORKBOOK_PATH = "xl/workbook.xml"

# Epochs for Excel serial dates: the default 1900 date system and the optional 1904 date system.
_USUAL_EPOCH = date(1899, 12, 30)
_EPOCH_OF_1904 = date(1904, 1, 1)

# Patterns for splitting a sheet: the XML before the rows, a numbered row, and sections where markup is not parsed.
_SHEET_START_PATTERN = re.compile(
    rb".*?<((?:\w+:)?worksheet)\s.*?<((?:\w+:)?sheetData)\s*>", re.DOTALL
)
_NUMBERED_ROW_PATTERN = re.compile(rb"<(?:\w+:)?row\s(?:[^<>]*\s)?r=")
_UNPARSED_SECTION_PATTERN = re.compile(
    rb"<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>", re.DOTALL
)

# Matches the start of any value element and captures its text if it is plain ASCII with no entity references.
_CELL_VALUE_PATTERN = re.compile(
    rb"""v(?<=[<:]v)(?=[\s>])(?:(?:\s+[\w:]+="[^"<>]*")*>([^<&\x80-\xff]*)(</))?"""
)

# The .xlsx escape sequence for characters that are invalid in XML. Surrogates are not decoded.
_ESCAPE_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


class MissingSheetError(Exception):
    """Raised when a workbook is readable but has no sheet with the requested name."""


class SheetChunk(NamedTuple):
    """A well-formed chunk of sheet XML, with its shared strings by index and the workbook's date epoch."""

    xml: bytes
    shared: dict[int, str]
    epoch: date


class SheetRow(NamedTuple):
    """A row's non-empty cell values by 1-based column index, and the indices of its numeric cells."""

    number: int
    values: dict[int, str]
    numeric: set[int]


def iter_sheet_chunks(
    content: bytes, sheet_name: str, chunk_bytes: int
) -> Iterator[SheetChunk]:
    """Yield the named sheet in chunks of about ``chunk_bytes``, without parsing its rows."""
    with zipfile.ZipFile(BytesIO(content)) as archive:
        path, shared_strings, epoch = _read_sheet_metadata(archive, sheet_name)
        with archive.open(path) as xml:
            for chunk in _split_sheet_xml(xml, chunk_bytes):
                yield SheetChunk(
                    chunk, _get_referenced_strings(chunk, shared_strings), epoch
                )


def parse_chunk_rows(xml: bytes, shared_strings: dict[int, str]) -> Iterator[SheetRow]:
    """Yield the rows of a chunk that have at least one value. Missing, empty and error cells are skipped."""
    row_number = 0
    for element in _iter_elements(BytesIO(xml), "row"):
        row_number = int(element.get("r", row_number + 1))
        if (row := _parse_row(element, row_number, shared_strings)).values:
            yield row


def _split_sheet_xml(xml: IO[bytes], size: int) -> Iterator[bytes]:
    buffer = bytearray(xml.read(size))
    header = _SHEET_START_PATTERN.match(bytes(buffer))
    is_splittable = header and _ends_inside_sheet_data(header[0], header[2])
    while block := xml.read(size):
        # A chunk can only start at a row with an explicit row number.
        row_match = is_splittable and _NUMBERED_ROW_PATTERN.search(block)
        if row_match and _ends_inside_sheet_data(
            chunk := bytes(buffer + block[: row_match.start()]), header[2]
        ):
            yield b"%s</%s></%s>" % (chunk, header[2], header[1])
            buffer = bytearray(header[0])
            block = block[row_match.start() :]
        buffer += block
    yield bytes(buffer)


def _ends_inside_sheet_data(xml: bytes, sheet_data_tag: bytes) -> bool:
    markup = _UNPARSED_SECTION_PATTERN.sub(b"", xml)
    return not any(
        marker in markup for marker in (b"<!", b"<?", b"</" + sheet_data_tag)
    )


def _get_referenced_strings(
    xml: bytes, shared_strings: dict[int, str]
) -> dict[int, str]:
    """Return the shared strings whose index appears as a cell value, or all of them if any value needs XML parsing."""
    values = set(_CELL_VALUE_PATTERN.findall(xml))
    if (
        b"\0" in xml
        or b"<!DOCTYPE" in xml
        or not all(is_plain for _, is_plain in values)
    ):
        return shared_strings
    referenced = {}
    for text, _ in values:
        with suppress(ValueError, KeyError):
            referenced[int(text)] = shared_strings[int(text)]
    return referenced


def _read_sheet_metadata(
    archive: zipfile.ZipFile, sheet_name: str
) -> tuple[str, dict[int, str], date]:
    """Return the sheet's path in the archive, and the workbook's shared strings and date epoch."""
    workbook_path = (
        _DEFAULT_WORKBOOK_PATH
        if _DEFAULT_WORKBOOK_PATH in archive.namelist()
        else _read_relationships(archive, "")["officeDocument"]
    )
    part_paths = _read_relationships(archive, workbook_path)
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    sheets = workbook.findall("{*}sheets/{*}sheet")
    if not sheets:
        raise ValueError("not a workbook")
    sheet_element = next(
        (sheet for sheet in sheets if sheet.get("name") == sheet_name), None
    )
    if sheet_element is None:
        raise MissingSheetError(sheet_name)
    (rel_id,) = (value for name, value in sheet_element.items() if name.endswith("}id"))
    uses_1904_dates = any(
        properties.get("date1904") in ("1", "true")
        for properties in workbook.findall("{*}workbookPr")
    )
    epoch = _EPOCH_OF_1904 if uses_1904_dates else _USUAL_EPOCH
    if "sharedStrings" not in part_paths:
        return part_paths[rel_id], {}, epoch
    with archive.open(part_paths["sharedStrings"]) as xml:
        return (
            part_paths[rel_id],
            dict(enumerate(map(_parse_rich_text, _iter_elements(xml, "si")))),
            epoch,
        )


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the archive paths of a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            path
        )
    return targets


def _iter_elements(xml: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Incrementally parse and yield the elements with the given tag, clearing each after use to free memory."""
    suffix = "}" + tag
    for _, element in ElementTree.iterparse(xml):
        if element.tag.endswith(suffix):
            yield element
            element.clear()


def _parse_row(
    element: ElementTree.Element, row_number: int, shared_strings: dict[int, str]
) -> SheetRow:
    if not 0 < row_number < 2**31:
        raise ValueError(f"row number {row_number}")
    namespace = element.tag.removesuffix("row")
    row, column = SheetRow(row_number, {}, set()), 0
    for cell in element.findall(f"{namespace}c"):
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        column = _column_index(address) if address else column + 1
        value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            value = "".join(map(_parse_rich_text, cell.findall(f"{namespace}is")))
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        elif cell_type == "b" and value:
            value = "FALSE" if value == "0" else "TRUE"
        if value and cell_type != "e":
            row.values[column] = value
            if cell_type == "n":
                row.numeric.add(column)
    return row


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + int(letter, 36) - 9
    if not 0 < index <= 16_384:
        raise ValueError(f"cell address {address}")
    return index


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or its concatenated rich text runs, excluding phonetic runs."""
    namespace = item.tag[:-2]
    fragments = [
        node.findtext(f"{namespace}t", "")
        for node in (item, *item.findall(f"{namespace}r"))
    ]
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), "".join(fragments))
