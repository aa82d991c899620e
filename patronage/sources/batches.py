"""Batch-versioned Parquet tables for streaming and incremental jobs.

Each batch writes to its own directory, which becomes visible only once Spark writes the success marker.
A retried batch overwrites the same directory, so writes are idempotent, and ``before`` lets it read
the same snapshot as its first attempt.
"""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.schemas import BOOLEAN, LONG, table
from patronage.session import create_small_dataframe
from patronage.sources.files import (
    SUCCESS_MARKER,
    exists,
    glob_paths,
    read_text_file,
    write_with_success_marker,
    write_text_file,
)

# Optional upsert column: true deletes the row with that key.
TOMBSTONE_COLUMN = "removed"

COMPACT_EVERY = 50

# Records the highest batch ID started, so the latest committed batch can be found without listing them all.
_LATEST_BATCH_MARKER = "_NEWEST"


class BatchTable:
    """An append-only table with one directory per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return the stored rows."""
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        write_text_file(
            self.spark,
            f"{self.path}/{_LATEST_BATCH_MARKER}",
            str(max(batch_id, self._newest())),
        )
        write_with_success_marker(typed_df, self._folder(batch_id))
        return self.read_batches([batch_id])

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those below ``before``."""
        markers = glob_paths(self.spark, self.path, f"batch-*/{SUCCESS_MARKER}")
        batch_ids = sorted(
            int(marker.split("/")[-2].removeprefix("batch-")) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def last(self, before: int | None = None) -> list[int]:
        """Return the latest committed batch ID (below ``before``, if given) as a list of at most one item."""
        max_batch_id = (
            self._newest() if before is None else min(self._newest(), before - 1)
        )
        return list(islice(filter(self.is_complete, range(max_batch_id, -1, -1)), 1))

    def is_complete(self, batch_id: int) -> bool:
        """Return whether the batch has a success marker."""
        return exists(self.spark, f"{self._folder(batch_id)}/{SUCCESS_MARKER}")

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch, or 0 for a new table."""
        return max(self.last(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally only those below ``before``."""
        return self.read_batches(self.batches(before))

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for small tables where each batch is a full snapshot."""
        return self.read_batches(self.last(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches."""
        if not batch_ids:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )

    def stream_batch(self, batch_id: int) -> DataFrame:
        """Read one batch as a stream that delivers all its rows in the query's first micro-batch."""
        return self.spark.readStream.schema(self.schema).parquet(self._folder(batch_id))

    def _newest(self) -> int:
        marker_text = read_text_file(self.spark, f"{self.path}/{_LATEST_BATCH_MARKER}")
        return int(marker_text) if marker_text else max(self.batches(), default=-1)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:08d}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    Each batch stores only its changed rows, which are merged into the latest snapshot on read.
    Every ``COMPACT_EVERY`` batches, compaction writes a new snapshot to limit the pending changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.schema = schema
        self.key = list(key)
        self._copies = BatchTable(spark, f"{path}/full", schema)
        self._changes = BatchTable(
            spark,
            f"{path}/changes",
            table(schema, **{TOMBSTONE_COLUMN: BOOLEAN}, batch=LONG),
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert, update or delete rows by key. Keys must be unique in ``df``; key comparison is null-safe.

        ``df`` is evaluated exactly once, as required for the micro-batch of a stateful stream.
        """
        is_deleted = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        if batch_id == 0:
            self._copies.write(df.filter(~is_deleted), batch_id)
            return
        changes_df = self._changes.write(
            df.withColumns({TOMBSTONE_COLUMN: is_deleted, "batch": F.lit(batch_id)}),
            batch_id,
        )
        if batch_id % COMPACT_EVERY == 0:
            snapshot_df, pending_df = self._layers(before=batch_id)
            self._copies.write(
                self._overlay(snapshot_df, pending_df.unionByName(changes_df)), batch_id
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._overlay(*self._layers(before))

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch, or 0 for a new table."""
        return max(self._copies.next_batch(), self._changes.next_batch())

    def _layers(self, before: int | None) -> tuple[DataFrame, DataFrame]:
        """Return the latest snapshot and the changes committed since."""
        snapshot_ids = self._copies.last(before)
        candidate_ids = range(
            max(snapshot_ids, default=-1) + 1,
            max(self._changes.last(before), default=-1) + 1,
        )
        pending_ids = list(filter(self._changes.is_complete, candidate_ids))
        return self._copies.read_batches(snapshot_ids), self._changes.read_batches(
            pending_ids
        )

    def _overlay(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_batch_id = F.max("batch").over(Window.partitionBy(*self.key))
        upserts_df = changes_df.withColumn("newest", latest_batch_id).filter(
            (F.col("batch") == F.col("newest")) & ~F.col(TOMBSTONE_COLUMN)
        )
        changed_keys_df = changes_df.select(F.struct(*self.key).alias("changed_key"))
        unchanged_df = snapshot_df.join(
            changed_keys_df, F.struct(*self.key) == F.col("changed_key"), "left_anti"
        )
        return unchanged_df.unionByName(upserts_df.select(*self.schema.names))
