"""Exact deduplication using deterministic block ids.

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id (the ``name``
column). Adjacent ids are then paired and assigned new ids in the same way, level by level, until each document has
a single content id. Ids come from comparing full values rather than hashes, so different texts cannot collide.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.frames import (
    prepare_documents,
    deduplicate_by_id,
    checkpoint_to_storage,
    exclude_documents,
)
from patronage.llm.texts import SPACE
from patronage.operators.joins import union_by_name

# A value id packs a hash bucket number (``range``) and the value's rank within that bucket.
_RANGE_BITS, _RANK_BITS = 22, 40


def normalise_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, rf"[\x09-\x0D]{SPACE}*|\x20{SPACE}+", " ")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return each document's ``doc_id``, ``keep_id`` (smallest id with equal text), ``group_size`` and ``kept``.

    Texts are compared after ``normalise_whitespace``, with no length limit, and null is treated as empty. Rows with
    the same ``doc_id`` count once, using the text that sorts first. Rows with a null id are omitted, and empty input
    returns no rows.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    groups = content_ids.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    members = content_ids.join(
        checkpoint_to_storage(groups.filter(F.col("group_size") > 1)),
        ["level", "name"],
        "left",
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return one full row per document kept by ``find_exact_duplicates``, plus all rows with a null id."""
    return exclude_documents(
        deduplicate_by_id(docs),
        find_exact_duplicates(docs, block_bytes).filter(~F.col("kept")),
    )


def assign_content_ids(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Assign each ``doc_id`` a (``level``, ``name``) key that documents share if and only if their texts are equal."""
    block_ids = checkpoint_to_storage(
        _assign_value_ids(_split_into_blocks(prepare_documents(docs), block_bytes))
    )
    max_blocks = block_ids.agg(F.max("width")).first()[0] or 1
    levels = [block_ids]
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            checkpoint_to_storage(
                _assign_value_ids(
                    _pair_adjacent_ids(levels[-1].filter(F.col("width") > 1))
                )
            )
        )
    return union_by_name(
        level_ids.filter(F.col("width") == 1).select(
            "doc_id", F.lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    )


def _split_into_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Return one row per block: its ``value``, ``position`` and the document's block count ``width`` (at least 1)."""
    encoded = docs.select(
        "doc_id", normalise_whitespace(F.col("text")).cast("binary").alias("bytes")
    )
    num_blocks = F.greatest(F.ceil(F.length("bytes") / size), F.lit(1)).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda i: F.substring("bytes", i * size + 1, size),
    )
    with_block_count = encoded.withColumn("width", num_blocks)
    return with_block_count.select(
        "doc_id", "width", F.posexplode_outer(blocks).alias("position", "value")
    )


def _pair_adjacent_ids(level_ids: DataFrame) -> DataFrame:
    """Build the next level's values by pairing adjacent ids. An unpaired final id forms its own value."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    pair_keys = F.shiftright(F.col("width") + 1, 1).alias("width"), F.shiftright(
        "position", 1
    ).alias("position")
    return level_ids.groupBy("doc_id", *pair_keys).agg(
        F.concat_ws(",", left, right).cast("binary").alias("value")
    )


def _assign_value_ids(values: DataFrame) -> DataFrame:
    """Replace each ``value`` with an integer id in the ``name`` column.

    Only the first occurrence of a value in each batch, its leader, is ranked; the other occurrences copy the
    leader's id. This avoids skew in both shuffles, even if a single value makes up a third of the table.
    """
    # Sort deterministically so that a retried task chooses the same leaders.
    ordered = values.select(
        "doc_id", "width", "position", "value"
    ).sortWithinPartitions("doc_id", "position")
    schema = "doc_id long, width int, position int, value binary, leader_id long, leader_position int"
    with_leaders = ordered.mapInArrow(_choose_leaders, schema)
    is_leader = F.col("value").isNotNull()
    partition_hash = F.when(is_leader, F.xxhash64("value")).otherwise(
        F.xxhash64("doc_id", "position")
    )
    rank = F.dense_rank().over(
        Window.partitionBy("range").orderBy(F.asc_nulls_last("value"))
    )
    ranked = with_leaders.withColumn(
        "range", F.pmod(partition_hash, F.lit(1 << _RANGE_BITS))
    ).withColumn("name", F.when(is_leader, F.shiftleft("range", _RANK_BITS) + rank))
    value_id = F.max("name").over(Window.partitionBy("leader_id", "leader_position"))
    return ranked.select("doc_id", "width", "position", value_id.alias("name"))


def _choose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["value"].dictionary_encode().indices.to_numpy()
        leader_idx = np.unique(codes, return_index=True)[1][codes]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "width", "position")},
                "value": batch["value"].take(
                    pa.array(leader_idx, mask=leader_idx != np.arange(len(leader_idx)))
                ),
                "leader_id": batch["doc_id"].take(leader_idx),
                "leader_position": batch["position"].take(leader_idx),
            }
        )
