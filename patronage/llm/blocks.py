"""Shuffle large numbers of small records as blocks: one row per ``bin``, with one list column per field.

Spark then converts, sorts and stores one row per block instead of one row per record.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from patronage.llm.texts import run_starts, mix64


def map_bins(
    blocks: DataFrame, func: Callable, schema: str, *sort_cols: Column
) -> DataFrame:
    """Repartition blocks by bin, sort each partition by bin and any ``sort_cols``, and apply ``func`` to it."""
    return (
        blocks.repartition("bin")
        .sortWithinPartitions("bin", *sort_cols)
        .mapInArrow(func, schema)
    )


def packed(records: pa.RecordBatch, keys: np.ndarray, bins: int) -> pa.RecordBatch:
    """Pack records into blocks by hashing their 64-bit keys, so equal keys get the same bin."""
    bin_ids = (mix64(keys.view(np.uint64)) % bins).astype(np.min_scalar_type(bins))
    order = np.argsort(bin_ids, kind="stable")
    starts = run_starts(bin_ids[order])
    columns = [
        pa.ListArray.from_arrays(np.append(starts, len(order)), field)
        for field in records.take(order).columns
    ]
    return pa.record_batch(
        [bin_ids[order[starts]].astype(np.int64), *columns],
        names=["bin", *records.column_names],
    )


def unpacked(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Flatten blocks back into records."""
    return pa.record_batch(
        {name: blocks[name].flatten() for name in blocks.column_names if name != "bin"}
    )


def serialise_blocks(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise each numeric list as a single-element binary list, which Spark can copy in one operation."""
    columns = {"bin": blocks["bin"]}
    list_offsets = np.arange(len(blocks) + 1)
    for name in blocks.column_names[1:]:
        values = blocks[name].values.to_numpy()
        buffers = [
            None,
            pa.py_buffer(blocks[name].offsets.to_numpy() * values.itemsize),
            pa.py_buffer(values),
        ]
        columns[name] = pa.ListArray.from_arrays(
            list_offsets, pa.Array.from_buffers(pa.binary(), len(blocks), buffers)
        )
    return pa.record_batch(columns)


def deserialise_records(
    records: pa.RecordBatch, dtypes: Mapping[str, type]
) -> pa.RecordBatch:
    """Decode the unpacked output of ``serialise_blocks`` into records, given the dtype of each field."""
    joined = {
        name: pc.binary_join(
            pa.ListArray.from_arrays([0, len(records)], records[name]), b""
        )
        for name in dtypes
    }
    return pa.record_batch(
        {
            name: np.frombuffer(joined[name][0].as_buffer(), dtype)
            for name, dtype in dtypes.items()
        }
    )


def iter_bin_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int, max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Unpack blocks sorted by bin, yielding ``(records, is_complete)`` in batches of about ``min_bytes``.

    ``is_complete`` is true when the batch contains only complete bins. A bin larger than about ``max_bytes``
    is split into batches of its own, each with ``is_complete`` set to false.
    """

    def iter_bin_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [*run_starts(batch["bin"].to_numpy()), len(batch)]
            ):
                bin_rows = batch[start:end]
                step = min(
                    len(bin_rows) * max_bytes // bin_rows.nbytes + 1, len(bin_rows)
                )
                yield from (
                    bin_rows[offset : offset + step]
                    for offset in range(0, len(bin_rows), step)
                )

    buffer, buffered_bytes = [], 0
    for _, blocks in groupby(
        iter_bin_slices(), lambda bin_slice: bin_slice["bin"][0].as_py()
    ):
        chunks = coalesce_batches(blocks, max_bytes)
        if len(lookahead := list(islice(chunks, 2))) > 1:
            yield from ((unpacked(chunk), False) for chunk in chain(lookahead, chunks))
            continue
        buffer += lookahead
        buffered_bytes += lookahead[0].nbytes
        if buffered_bytes >= min_bytes:
            yield unpacked(pa.concat_batches(buffer)), True
            buffer, buffered_bytes = [], 0
    if buffer:
        yield unpacked(pa.concat_batches(buffer)), True


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches into non-empty batches of at least ``min_bytes``. The last one may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
