"""Union and join helpers, including salted joins for skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.scratch import materialize

# Maximum number of rows to broadcast.
BROADCAST_ROWS_SETTING = "spark.patronage.join.broadcastRows"
DEFAULT_BROADCAST_ROWS = "200000"

# Join keys with more rows than this are salted across several tasks.
HOT_KEY_ROWS_SETTING = "spark.patronage.join.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = "500000"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation by key replaces a full outer join with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup_df`` that has one row per key; ``how`` is inner or left.

    The lookup table is counted and, if small enough, broadcast to avoid a shuffle. Otherwise a shuffle
    join is used, with hot keys salted across several tasks. Detecting hot keys takes a scan of ``df``,
    unless ``counted_in`` names a lookup column that already holds the row count for each key.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= _get_broadcast_row_limit(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    key_counts_df = (
        lookup_df.select(*join_keys, F.col(counted_in).alias("count"))
        if counted_in
        else df.groupBy(*join_keys).count()
    )
    return _salted_join(df, lookup_df, key_counts_df, list(join_keys), how)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_counts_df: DataFrame,
    join_keys: list[str],
    how: str,
) -> DataFrame:
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(HOT_KEY_ROWS_SETTING, DEFAULT_HOT_KEY_ROWS))
    # The limit bounds the broadcast size. Hot keys beyond it are joined unsalted, so no rows are lost.
    hot_keys_df = (
        key_counts_df.withColumn("_splits", F.ceil(F.col("count") / rows_per_task))
        .filter(F.col("_splits") > 1)
        .orderBy(F.desc("_splits"))
        .limit(_get_broadcast_row_limit(spark))
        .select(F.struct(*join_keys).alias("_hot_key"), "_splits")
    )
    broadcast_hot_keys_df = F.broadcast(materialize(hot_keys_df))
    num_salts = F.coalesce("_splits", F.lit(1))

    def tag_hot_keys(input_df: DataFrame) -> DataFrame:
        # Struct equality is null-safe for fields, so skewed null keys are salted too.
        return input_df.join(
            broadcast_hot_keys_df, F.struct(*join_keys) == F.col("_hot_key"), "left"
        )

    # Salt by input partition id: it separates even identical rows and is stable across task retries.
    left_df = tag_hot_keys(df).select(
        *df.columns, F.pmod(F.spark_partition_id(), num_salts).alias("_salt")
    )
    right_df = tag_hot_keys(lookup_df).select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return left_df.join(right_df, [*join_keys, "_salt"], how).drop("_salt")


def _get_broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS))
