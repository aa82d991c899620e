"""DataFrame utilities shared by the corpus operators."""

import pickle

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.scratch import materialize

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and let Spark clean up its upstream shuffle files.

    A job that checkpoints each step survives executor loss and needs shuffle disk for only one step at a time.
    Each side of a join with a checkpointed DataFrame also gets its own shuffle, so AQE can split skewed partitions.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        # Spark reads this setting when a DataFrame is created, so create a new one.
        return materialize(df.select("*"))
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definitions, so executors do not need them installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, model: object):
        self.packed = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.packed,)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each ``doc_id``, plus all rows with a null id.

    The initial duplicate check reads only the ids, so the texts are shuffled only if duplicates exist.
    """
    has_id = F.col("doc_id").isNotNull()
    if (
        docs.filter(has_id).groupBy("doc_id").count().filter(F.col("count") > 1).count()
        == 0
    ):
        return docs
    rows = docs.filter(has_id).select("doc_id", F.struct("*").alias("row"))
    window = Window.partitionBy("doc_id").orderBy(
        F.asc_nulls_last("row.text"), F.xxhash64(F.to_json("row"))
    )
    deduplicated = rows.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") == 1
    )
    return deduplicated.select("row.*").union(docs.filter(~has_id))


def prepare_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and the given columns, with one row per non-null id. Null text becomes empty."""
    unique_docs = deduplicate_by_id(docs).filter(F.col("doc_id").isNotNull())
    return unique_docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *columns
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so that it can be decoded safely."""
    return F.make_valid_utf8(text_or_empty(column))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``. A shuffle hash join on the ids avoids sorting the texts."""
    ids = excluded.select("doc_id").alias("dropped").hint("shuffle_hash")
    return docs.alias("docs").join(
        ids, F.col("docs.doc_id") == F.col("dropped.doc_id"), "left_anti"
    )


def collect_most_frequent(counts: DataFrame, key: str, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows of a checkpointed DataFrame, by descending ``count`` and then ascending key.

    A coarse histogram first determines a minimum count. Without it, every partition would send ``limit`` rows.
    """
    bucket = F.floor(F.log2("count") * 16)
    min_bucket, total_rows = 0, 0
    for min_bucket, num_rows in sorted(
        counts.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        if (total_rows := total_rows + num_rows) >= limit:
            break
    return (
        counts.filter(bucket >= min_bucket)
        .orderBy(F.desc("count"), key)
        .limit(limit)
        .toArrow()
    )
