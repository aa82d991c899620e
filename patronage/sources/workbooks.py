"""Uploaded workbooks as a Spark source.

Tasks first extract the sheet XML from each file, which is fast, and then parse it into cell strings,
which is slow. In between, sheets are split into bounded-size chunks and repartitioned across the cluster.
:mod:`patronage.operators.conversion` casts the strings to their target types.
"""

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, MapType

from patronage.operators.joins import join_lookup_table
from patronage.schemas import (
    CELL_COLUMNS,
    DATE,
    INT,
    LONG,
    SHEET_CELLS_SCHEMA,
    TEXT,
    table,
)
from patronage.scratch import materialize
from patronage.session import create_small_dataframe
from patronage.sources.files import list_paths_recursively, exists, escape_glob
from patronage.sources.inputs import (
    get_input_path,
    read_input,
    stream_input,
    get_stream_options,
)
from patronage.sources.xlsx import (
    CORRUPT_FILE_ERRORS,
    MissingSheetError,
    SheetRow,
    parse_chunk_rows,
    iter_sheet_chunks,
)

INVOICE_SHEET = "Year 2010-2011"
PREVIOUS_SHEET = "Year 2009-2010"

# Chunk size for splitting a sheet's XML.
PIECE_BYTES = 2 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]

_UPLOAD_TABLE = "workbook_files"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FOLDER_OPTIONS = {
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
    "recursiveFileLookup": "true",
}
_TIMESTAMP_COLUMN_POSITION = CELL_COLUMNS.index("cell_e") + 1
_ROWS_PER_BATCH = 10_000

_CONTENT_SCHEMA = table(path=TEXT, content=BinaryType())
_FILE_SCHEMA = table(file_id=LONG, file_name=TEXT, problem=TEXT)
_CHUNK_SCHEMA = table(
    _FILE_SCHEMA, piece=INT, xml=BinaryType(), shared=MapType(INT, TEXT), epoch=DATE
)

# Parsing a chunk yields one record per row, followed by one metadata record for the chunk.
_ROW_SCHEMA = table(table(row_no=INT, serial_epoch=DATE), SHEET_CELLS_SCHEMA)
_RECORD_SCHEMA = table(
    _FILE_SCHEMA, _ROW_SCHEMA, column_count=INT, row_count=LONG, header=TEXT
)
_PIECE_LAYOUT = to_arrow_schema(_CHUNK_SCHEMA)
_RECORD_LAYOUT = to_arrow_schema(_RECORD_SCHEMA)


class ParsedSheets:
    """The same sheet from many workbooks, parsed once. Invalid files get an error status instead of failing the job."""

    def __init__(self, workbooks_df: DataFrame, sheet: str = INVOICE_SHEET):
        records_df = materialize(parse_workbooks(workbooks_df, sheet))
        self._rows = records_df.where(F.col("row_no").isNotNull())
        self._pieces = records_df.where(F.col("row_no").isNull())

    def files(self) -> DataFrame:
        """Return each file's shape, header and ``status``: unreadable, missing_sheet, wrong_width or ok."""
        problem = F.max("problem")
        column_count = F.max("column_count")
        status = F.coalesce(
            problem,
            F.when(column_count == len(CELL_COLUMNS), "ok").otherwise("wrong_width"),
        )
        aggregates = {
            "column_count": column_count,
            "row_count": F.sum("row_count"),
            "header": F.max("header"),
        }
        return self._pieces.groupBy("file_id", "file_name").agg(
            status.alias("status"),
            *[
                F.when(problem.isNull(), expr).alias(name)
                for name, expr in aggregates.items()
            ],
        )

    def refused(self) -> DataFrame:
        """Return the rejected files, with their status as the ``reason``."""
        status = F.col("status")
        return (
            self.files()
            .where(status != "ok")
            .select("file_id", "file_name", status.alias("reason"))
        )

    def rows(self) -> DataFrame:
        """Return the data rows of valid files as cell strings. ``serial_epoch`` is set for numeric timestamp cells."""
        return self._rows_outside(self.refused())

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Return the first non-empty data rows of each readable sheet, even if its column count is wrong."""
        readable_df = self._rows_outside(
            self.refused().where(F.col("reason") == "unreadable")
        )
        row_number = F.row_number().over(
            Window.partitionBy("file_id").orderBy("row_no")
        )
        preview_df = (
            readable_df.withColumn("place", row_number)
            .where(F.col("place") <= num_rows)
            .select("file_id", "row_no", *CELL_COLUMNS)
        )
        return preview_df.sortWithinPartitions("file_id", "row_no")

    def _rows_outside(self, rejected_df: DataFrame) -> DataFrame:
        joined_df = join_lookup_table(
            self._rows.select("file_id", *_ROW_SCHEMA.names),
            rejected_df.drop("file_name"),
            ["file_id"],
            "left",
        )
        return joined_df.where(F.col("reason").isNull()).drop("reason")


def read_workbooks(spark: SparkSession, source: str) -> DataFrame:
    """Read ``(file_id, file_name, file_bytes)`` from the source's upload table, falling back to its .xlsx files."""
    if exists(spark, get_input_path(source, _UPLOAD_TABLE)):
        return read_input(spark, source, _UPLOAD_TABLE)
    paths = _list_workbook_paths(spark, source)
    if not paths:
        raise FileNotFoundError(
            f"No workbooks to load: {source} has neither .xlsx files nor {_UPLOAD_TABLE}.parquet"
        )
    scanned_df = _scan_workbook_files(spark, source)
    return _to_upload_schema(scanned_df.union(_read_unscanned_files(paths, scanned_df)))


def read_skipped_workbooks(
    spark: SparkSession, source: str, known: DataFrame
) -> DataFrame:
    """Read the files that :func:`stream_workbooks` skips, excluding those whose ``file_id`` is in ``known``."""
    if exists(spark, get_input_path(source, _UPLOAD_TABLE)):
        return _to_upload_schema(create_small_dataframe(spark, [], _CONTENT_SCHEMA))
    return _to_upload_schema(
        _read_unscanned_files(
            _list_workbook_paths(spark, source),
            _scan_workbook_files(spark, source),
            known,
        )
    )


def stream_workbooks(spark: SparkSession, source: str) -> DataFrame:
    """Stream existing and new files as in :func:`read_workbooks`, except those that Spark's file source skips."""
    if exists(spark, get_input_path(source, _UPLOAD_TABLE)):
        return stream_input(spark, source, _UPLOAD_TABLE)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(**_FOLDER_OPTIONS, **get_stream_options(spark))
    return _to_upload_schema(reader.load(_resolve_source_glob(spark, source)))


def parse_workbooks(workbooks_df: DataFrame, sheet: str) -> DataFrame:
    """Parse each workbook's sheet in a single scan, returning a record per row and a metadata record per chunk."""
    files_df = workbooks_df.select("file_id", "file_name", "file_bytes")
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        files_df.rdd.getNumPartitions(),
    )
    chunks_df = files_df.mapInArrow(
        _make_row_mapper(partial(_split_workbook, sheet, PIECE_BYTES)), _CHUNK_SCHEMA
    )
    return (
        chunks_df.repartition(num_partitions, "file_id", "piece")
        .drop("piece")
        .mapInArrow(_make_row_mapper(_parse_chunk), _RECORD_SCHEMA)
    )


def _make_row_mapper(row_func: Callable[..., Batches]) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that calls ``row_func`` with the values of each row."""

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                yield from row_func(*(value.as_py() for value in row))

    return map_batches


def _split_workbook(
    sheet: str, piece_bytes: int, file_id: int, file_name: str, content: bytes
) -> Batches:
    def make_record_batch(**values: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"file_id": file_id, "file_name": file_name, **values}], _PIECE_LAYOUT
        )

    try:
        for chunk_index, chunk in enumerate(
            iter_sheet_chunks(content, sheet, piece_bytes)
        ):
            yield make_record_batch(piece=chunk_index, **chunk._asdict())
    except MissingSheetError:
        yield make_record_batch(problem="missing_sheet")
    except CORRUPT_FILE_ERRORS:
        yield make_record_batch(problem="unreadable")


def _parse_chunk(
    file_id: int,
    file_name: str,
    problem: str | None,
    xml: bytes,
    shared: list,
    epoch: date,
) -> Batches:
    file_metadata = {"file_id": file_id, "file_name": file_name}
    if not problem:
        try:
            records = _iter_records(
                file_metadata, parse_chunk_rows(xml, dict(shared)), epoch
            )
            while batch_records := list(islice(records, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_records, _RECORD_LAYOUT)
        except CORRUPT_FILE_ERRORS:
            problem = "unreadable"
    if problem:
        yield pa.RecordBatch.from_pylist(
            [{**file_metadata, "problem": problem}], _RECORD_LAYOUT
        )


def _iter_records(
    file_metadata: dict, rows: Iterator[SheetRow], epoch: date
) -> Iterator[dict]:
    column_count, row_count, header = 0, 0, ""
    for row_number, values, numeric_columns in rows:
        column_count = max(column_count, *values)
        if row_number == 1:
            header = max(header, "|".join(values[column] for column in sorted(values)))
            continue
        row_count += 1
        record = {
            name: values.get(column) for column, name in enumerate(CELL_COLUMNS, 1)
        }
        record.update(
            file_id=file_metadata["file_id"],
            row_no=row_number,
            serial_epoch=(
                epoch if _TIMESTAMP_COLUMN_POSITION in numeric_columns else None
            ),
        )
        yield record
    yield {
        **file_metadata,
        "column_count": column_count,
        "row_count": row_count,
        "header": header,
    }


def _list_workbook_paths(spark: SparkSession, source: str) -> list[str]:
    return [
        path
        for path in list_paths_recursively(spark, source)
        if path.lower().endswith(".xlsx")
    ]


def _scan_workbook_files(spark: SparkSession, source: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(**_FOLDER_OPTIONS)
    return reader.load(_resolve_source_glob(spark, source)).select(
        *_CONTENT_SCHEMA.names
    )


def _read_unscanned_files(
    paths: list[str], scanned_df: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Read the listed files that Spark's scan skips: empty files and paths with a component starting with _ or a dot.

    Tasks open them with Arrow. Files on a file system that Arrow does not support are returned empty, and so are rejected.
    """

    def read_file(path: str) -> Batches:
        try:
            fs, fs_path = FileSystem.from_uri(
                quote(path, safe=":/@").replace("s3a://", "s3://")
            )
        except pa.ArrowInvalid:
            yield pa.record_batch({"path": [path], "content": [b""]})
            return
        if fs.get_file_info(fs_path).is_file:
            with fs.open_input_file(fs_path) as file:
                yield pa.record_batch({"path": [path], "content": [file.read()]})

    spark = scanned_df.sparkSession
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    unscanned_df = paths_df.join(scanned_df.select("path"), "path", "left_anti")
    if known is not None:
        unscanned_df = unscanned_df.join(
            known, _file_id() == F.col("file_id"), "left_anti"
        )
    repartitioned_df = unscanned_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return materialize(
        repartitioned_df.mapInArrow(_make_row_mapper(read_file), _CONTENT_SCHEMA)
    )


def _resolve_source_glob(spark: SparkSession, source: str) -> str:
    if not exists(spark, source):
        raise FileNotFoundError(f"No workbooks to load: nothing at {source}")
    return escape_glob(source)


def _file_id() -> Column:
    """Hash the path to produce a file ID that is stable across reruns."""
    return F.xxhash64("path")


def _to_upload_schema(files_df: DataFrame) -> DataFrame:
    file_name = F.substring_index("path", "/", -1)
    return files_df.select(
        _file_id().alias("file_id"),
        file_name.alias("file_name"),
        F.col("content").alias("file_bytes"),
    )
