"""All of a job's outputs, organized under one root directory."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.profiles import MAIN, Profile
from patronage.scratch import new_run_dir, materialize
from patronage.session import observe_row_count
from patronage.sources.batches import BatchTable, KeyedTable
from patronage.sources.buckets import BucketedKeyStore
from patronage.sources.exports import CsvExports
from patronage.sources.files import (
    to_absolute_path,
    exists,
    escape_glob,
    read_text_file,
    touch,
    write_text_file,
)
from patronage.sources.stores import CatalogStore, FolderStore, TableStore

_WORKSPACE_MARKER = "_PATRONAGE"
_SUBFOLDERS = ("tables", "reports", "exports", "live", "checkpoints", "catalog")


class Workspace:
    """A job's outputs. Only these subdirectories are written; anything else under the root is left untouched.

    ``tables/``
        Tables that each run fully overwrites, unless another store is provided for them.
    ``reports/``
        Small tables for reporting and charts: counts, checks, statistics.
    ``exports/``
        CSV files.
    ``live/``
        Tables that streaming and incremental jobs update batch by batch.
    ``checkpoints/``
        Streaming query progress and state.
    ``catalog/``
        Data files of tables registered in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        tables: TableStore | None = None,
    ):
        """Without a root, the workspace is a new folder under ``spark.checkpoint.dir``."""
        self.spark = spark
        self.root = to_absolute_path(spark, str(root or new_run_dir(spark)))
        _mark_workspace_root(spark, self.root)
        self.folders = FolderStore(spark, f"{self.root}/tables")
        self.tables = tables or self.folders
        self.reports = FolderStore(spark, f"{self.root}/reports")
        self.exports = CsvExports(spark, f"{self.root}/exports")
        # Row count of each table as last written by this instance.
        self.row_counts: dict[str, int] = {}

    @classmethod
    def at(cls, spark: SparkSession, target: "Target") -> "Workspace":
        """Resolve a job's ``target`` argument to a workspace."""
        return target if isinstance(target, cls) else cls(spark, target)

    @classmethod
    def existing(
        cls, spark: SparkSession, location: "Workspace | str"
    ) -> "Workspace | None":
        """Return the existing workspace at ``location``, or None. Nothing is written."""
        return (
            cls.at(spark, location)
            if isinstance(location, cls)
            or exists(spark, f"{location}/{_WORKSPACE_MARKER}")
            else None
        )

    def store(self, name: str, df: DataFrame, profile: Profile) -> DataFrame:
        """Overwrite a table derived from the raw lines, record the profile used, and return the stored table."""
        if any(path.split("/")[-2] == name for path in df.inputFiles()):
            # Materialize first, as the input may read from the files about to be overwritten.
            df = materialize(df)
        df, get_row_count = observe_row_count(df)
        write_text_file(self.spark, self._rules_path(name), "being replaced")
        stored_df = self.tables.replace(name, df)
        write_text_file(self.spark, self._rules_path(name), repr(profile))
        self.row_counts[name] = get_row_count()
        return stored_df

    def stored(self, name: str) -> DataFrame:
        """Read a table written by an upstream job, raising if it is missing."""
        if not self.tables.has(name):
            raise FileNotFoundError(
                f"The target {self.root} holds no complete table {name}; run its stage first"
            )
        return self.tables.read(name)

    def holds(self, name: str, profile: Profile) -> bool:
        """Return whether the table exists and was built with ``profile``. Assume ``MAIN`` if no profile was recorded."""
        return (
            read_text_file(self.spark, self._rules_path(name)) or repr(MAIN)
        ) == repr(profile) and self.tables.has(name)

    def catalog(self, namespace: str | None = None) -> CatalogStore:
        """Return a catalog store. The default namespace is derived from a hash of the workspace root."""
        namespace = (
            namespace or f"patronage_{sha256(self.root.encode()).hexdigest()[:16]}"
        )
        return CatalogStore(self.spark, namespace, f"{self.root}/catalog/{namespace}")

    def batch_table(self, name: str, schema: StructType) -> BatchTable:
        """Return an append-only live table."""
        return BatchTable(self.spark, self.live_path(name), schema)

    def keyed_table(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> KeyedTable:
        """Return a live table that supports upserts by key."""
        return KeyedTable(self.spark, self.live_path(name), schema, key)

    def bucketed_keys(self, name: str, schema: StructType) -> BucketedKeyStore:
        """Return a live table of bucketed keys for deduplicating across batches."""
        return BucketedKeyStore(self.catalog(), name, self.live_path(name), schema)

    def live_path(self, name: str) -> str:
        """Return the directory of a live table."""
        return f"{self.root}/live/{name}"

    def checkpoint_path(self, name: str) -> str:
        """Return the checkpoint directory of a streaming query."""
        return f"{self.root}/checkpoints/{name}"

    def _rules_path(self, name: str) -> str:
        return f"{self.folders.root}/_rules/{name}"


def _mark_workspace_root(spark: SparkSession, root: str) -> None:
    """Mark the root as a workspace, raising if overwriting a table there could affect unrelated files."""
    if escape_glob(root) != root:
        raise ValueError(
            f"Spark would read the target {root} as a glob pattern; choose a plainer name"
        )
    if exists(spark, f"{root}/{_WORKSPACE_MARKER}"):
        return
    if conflicting_dirs := [
        name for name in _SUBFOLDERS if exists(spark, f"{root}/{name}")
    ]:
        raise FileExistsError(
            f"The target {root} already has {', '.join(conflicting_dirs)} from elsewhere; choose another"
        )
    touch(spark, f"{root}/{_WORKSPACE_MARKER}")


# A directory, a preconfigured workspace, or None for a new directory under spark.checkpoint.dir.
Target = Workspace | str | None

# A directory of input tables, or the target of an upstream job.
Source = Workspace | str
