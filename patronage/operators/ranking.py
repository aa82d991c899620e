"""Unique global ranks without shuffling the table into a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.scratch import materialize


def with_rank(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Materialize ``df`` and add a 1-based ``rank`` ordered by ``sort_keys``, which must end in a unique key.

    Rows are range-partitioned on all sort keys, which avoids skew from heavily tied values, and
    numbered within each partition. Only each partition's size and first row ID are collected.
    The data is materialized first because range boundaries are sampled and could change on recomputation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    first_ranks = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    for (partition_id, first_row_id, _), first_rank in zip(
        partition_stats, first_ranks, strict=False
    ):
        offsets[partition_id] = first_rank - first_row_id
    # Serialize the offsets as JSON so they reach the JVM in one call, regardless of the partition count.
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<long>"), "_slice")
    return partitioned_df.select(*df.columns, (F.col("_row") + offset).alias("rank"))
