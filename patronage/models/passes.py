"""Helpers for running a numeric kernel over a DataFrame in a single pass, used in iterative model fitting."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.scratch import cached, materialize

# Maximum rows per kernel call, to keep intermediate arrays small.
ROWS_PER_CALL = 2048


def checkpoint_and_cache(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache a DataFrame for repeated scans, backed by a materialised copy for recovering lost partitions."""
    return cached(materialize(df))


def as_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack numeric Arrow columns into a float64 matrix."""
    return np.column_stack(
        [np.asarray(column, dtype=float) for column in batch.columns]
    )


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``ROWS_PER_CALL`` rows."""
    return (
        batch.slice(start, ROWS_PER_CALL)
        for start in range(0, len(batch), ROWS_PER_CALL)
    )


def sum_kernel(df: DataFrame, kernel: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum the output of ``kernel`` over all rows of a non-empty numeric DataFrame, returning a flat array.

    The kernel maps a matrix of rows to a fixed-shape array. Partial sums are merged as decimals,
    so the result does not depend on task completion order.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for chunk in slice_batch(batch):
                chunk_sum = kernel(as_matrix(chunk)).ravel()
                total = chunk_sum if total is None else total + chunk_sum
        if total is not None:
            yield pa.record_batch({"slot": np.arange(len(total)), "part": total})

    sums = (
        df.mapInArrow(compute_partial_sums, "slot long, part double")
        .groupBy("slot")
        .agg(F.sum(F.col("part").cast("decimal(38,22)")).cast("double"))
    )
    return np.array([total for _, total in sorted(sums.collect())])
