"""A large bucketed key table for deduplicating new batches without shuffling the stored keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources.files import glob_paths
from patronage.sources.stores import CatalogStore, quote_sql_string


class BucketedKeyStore:
    """A key table partitioned by batch and bucketed on all key columns.

    Spark keeps bucketing metadata only in the catalog, so the directory is registered as an external table.
    A new table gets one bucket per shuffle partition. The bucket count is encoded in the
    directory name so that a later session with an empty catalog can register the table again.
    """

    def __init__(self, catalog: CatalogStore, name: str, path: str, schema: StructType):
        self.spark = catalog.spark
        self.table = catalog.qualified(name)
        self.columns = schema.names
        existing_paths = glob_paths(self.spark, path, "buckets-*")
        default_buckets = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.buckets = int(
            existing_paths[0].rpartition("-")[2] if existing_paths else default_buckets
        )
        location = f"{path}/buckets-{self.buckets}"
        bucket_columns = ", ".join(self.columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({schema.toDDL()}, batch INT) USING parquet "
            f"PARTITIONED BY (batch) CLUSTERED BY ({bucket_columns}) INTO {self.buckets} BUCKETS LOCATION {quote_sql_string(location)}"
        )
        if existing_paths:
            self.spark.catalog.recoverPartitions(self.table)

    def add(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition with the given distinct keys and return those not in earlier batches.

        Writing first gives both sides of the anti join the same bucketing, so neither is shuffled.
        """
        repartitioned_df = keys_df.select(*self.columns).repartition(
            self.buckets, *self.columns
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.table} PARTITION (batch = {batch_id}) TABLE {{keys}}",
            keys=repartitioned_df,
        )
        return self.unseen(
            self.spark.table(self.table)
            .filter(F.col("batch") == batch_id)
            .select(*self.columns),
            batch_id,
        )

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows whose key does not appear in any batch below ``before``."""
        return df.join(
            self.spark.table(self.table).filter(F.col("batch") < before),
            self.columns,
            "left_anti",
        )
