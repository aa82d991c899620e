"""Near-duplicate detection: circulant MinHash LSH generates candidates, and exact Jaccard similarity verifies them.

Buckets are resolved without enumerating all pairs or dropping candidates. Each member is first compared with the
bucket's pivot (its most representative member), which resolves a duplicate cluster of any size in one comparison per
member. Unresolved members are pruned with an exact overlap bound, and the rest are compared in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.components import connected_components, build_star_edges
from patronage.llm.frames import (
    prepare_documents,
    deduplicate_by_id,
    checkpoint_to_storage,
    exclude_documents,
)
from patronage.llm.minhash import CirculantMinHash, hash_shingles, shingle_set
from patronage.llm.texts import group_ids_from_counts, mix64, rebatch_by_bytes

# Per-document overhead added to the shingle count when sizing tiles, so the number of documents is bounded too.
_DOCUMENT_WEIGHT = 512
_COLUMNS_PER_CHUNK = 4096


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    minhash: CirculantMinHash = CirculantMinHash(),
    block_weight: int = 1 << 17,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold_pct`` percent.
    A pair is missed only if its signatures share no band, so a lower threshold needs a ``minhash`` with fewer rows.

    Null and empty texts have no shingles and never match. There is no limit on text length. Rows are deduplicated by
    ``doc_id``, keeping the text that sorts first. Rows with a null id are dropped. Empty input returns no rows.
    """
    texts = prepare_documents(docs)
    doc_buckets = checkpoint_to_storage(minhash.band_buckets(texts, shingle_words))
    candidates = checkpoint_to_storage(
        texts.join(_select_pivots(doc_buckets).hint("shuffle_hash"), "doc_id")
    )
    comparisons = checkpoint_to_storage(
        _compare_with_pivots(candidates, shingle_words, threshold_pct)
    )
    unresolved = checkpoint_to_storage(
        _find_unresolved_members(comparisons).join(
            candidates.select("doc_id", "text"), "doc_id"
        )
    )
    tiles = _assign_tiles(
        checkpoint_to_storage(
            _filter_by_shingle_overlap(unresolved, shingle_words, threshold_pct)
        ),
        block_weight,
    )
    tile_edges = tiles.groupBy("group", "low", "high").applyInArrow(
        lambda tile: _find_edges_in_tile(tile, shingle_words, threshold_pct),
        "doc_id long, pivot long",
    )
    components = connected_components(
        comparisons.filter("linked").select("doc_id", "pivot").union(tile_edges)
    )

    component_id = F.coalesce("component", "doc_id")
    return doc_buckets.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Return one row, with all columns, per document kept by ``find_near_duplicates``, plus rows with a null id."""
    return exclude_documents(
        deduplicate_by_id(docs),
        find_near_duplicates(docs, shingle_words, threshold_pct).filter(~F.col("kept")),
    )


def _select_pivots(doc_buckets: DataFrame) -> DataFrame:
    """Return the ``pivots`` of each document's shared buckets, most representative first.

    Documents are ranked by total bucket size, since the original of many modified copies falls in the largest buckets.
    """
    entries = doc_buckets.filter(F.col("n_shingles") > 0).select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    collisions = entries.join(
        checkpoint_to_storage(
            entries.groupBy("bucket").count().filter(F.col("count") > 1)
        ),
        "bucket",
    )
    sort_key = -F.sum("count").over(Window.partitionBy("doc_id"))
    members = checkpoint_to_storage(
        collisions.select("bucket", "doc_id", sort_key.alias("oddness"))
    )
    pivots = checkpoint_to_storage(
        members.groupBy("bucket").agg(
            F.min(F.struct("oddness", "doc_id")).alias("pivot")
        )
    )
    pivots_by_doc = members.join(pivots, "bucket").groupBy("doc_id")
    return pivots_by_doc.agg(
        F.sort_array(F.collect_set("pivot"))["doc_id"].alias("pivots")
    )


def _compare_with_pivots(
    candidates: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return ``linked``, the pivot's ``group`` and the document's ``label`` for each (``doc_id``, ``pivot``) pair.

    A pivot's group is its own first pivot, which merges heavily overlapping buckets. A document's label is the first
    pivot it is linked to, falling back to its own id. Documents with the same label are connected.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(2)(partial(shingle_set, size=shingle_words))

        def is_linked(text: bytes | None, pivot_text: bytes | None) -> bool:
            if text is None or pivot_text is None:
                return True
            pivot_shingles = get_shingles(pivot_text)
            doc_shingles = get_shingles(text)
            return _is_similar(
                len(doc_shingles & pivot_shingles),
                len(doc_shingles),
                len(pivot_shingles),
                threshold_pct,
            )

        for batch in rebatch_by_bytes(batches):
            texts = (
                batch[name].cast(pa.binary()).to_pylist()
                for name in ("text", "pivot_text")
            )
            yield batch.drop_columns(["text", "pivot_text"]).append_column(
                "linked", [*map(is_linked, *texts)]
            )

    doc_pivots = candidates.select(
        "doc_id", "text", F.posexplode("pivots").alias("turn", "pivot")
    )
    pivots = candidates.select(
        F.col("doc_id").alias("pivot"), F.col("pivots")[0].alias("group"), "text"
    )
    # Null marks a pair with identical texts, which avoids shuffling or serialising them.
    pairs = doc_pivots.withColumn(
        "text", F.when(F.col("doc_id") != F.col("pivot"), F.col("text"))
    ).join(pivots.withColumnRenamed("text", "pivot_text"), "pivot")
    text_columns = (
        F.when(F.col("text") != F.col("pivot_text"), F.col(name)).alias(name)
        for name in ("text", "pivot_text")
    )
    comparisons = pairs.select(
        "doc_id", "turn", "pivot", "group", *text_columns
    ).mapInArrow(
        verify_pairs, "doc_id long, turn int, pivot long, group long, linked boolean"
    )
    first_linked_pivot = F.min_by("pivot", F.when(F.col("linked"), F.col("turn"))).over(
        Window.partitionBy("doc_id")
    )
    return comparisons.select(
        "doc_id",
        "pivot",
        "group",
        "linked",
        F.coalesce(first_linked_pivot, "doc_id").alias("label"),
    )


def _find_unresolved_members(comparisons: DataFrame) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``label`` for members that share a pivot with a differently labelled member."""
    members = comparisons.filter(F.col("doc_id") != F.col("pivot"))
    multi_label_pivots = (
        members.groupBy("pivot")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    return (
        members.join(checkpoint_to_storage(multi_label_pivots), "pivot")
        .select("group", "doc_id", "label")
        .distinct()
    )


def _filter_by_shingle_overlap(
    unresolved: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Keep members that share at least ``threshold_pct`` percent of their shingles with other labels in their group.

    Only these members can match across labels, so this prunes documents that merely share a common passage.
    The shingle count is added as ``size``.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingle_sets = list(hash_shingles(batch["text"], shingle_words))
            sizes = np.array([*map(len, shingle_sets)])
            rows = (
                batch.select(["group", "doc_id", "label"])
                .append_column("size", sizes)
                .take(group_ids_from_counts(sizes))
            )
            group_scoped_hashes = np.concatenate(shingle_sets) ^ mix64(
                rows["group"].to_numpy().view(np.uint64)
            )
            yield rows.append_column("shingle", group_scoped_hashes.view(np.int64))

    shingles = unresolved.mapInArrow(
        explode_shingles, "group long, doc_id long, label long, size long, shingle long"
    )
    multi_label_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    overlap_counts = (
        shingles.join(checkpoint_to_storage(multi_label_shingles), "shingle")
        .groupBy("group", "doc_id", "size")
        .count()
    )
    candidates = overlap_counts.filter(
        100 * F.col("count") >= threshold_pct * F.col("size")
    ).drop("count")
    return unresolved.join(candidates, ["group", "doc_id"])


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to the tiles (pairs of ``low`` and ``high`` blocks in its group) where it is compared.

    Inner members, whose label equals the group id, are already connected. They go in the last blocks, which are paired
    only with outer blocks, so comparing a few outliers against a large duplicate cluster takes a single pass over it.
    """
    is_inner = F.col("label") == F.col("group")
    weight = F.col("size") + _DOCUMENT_WEIGHT
    n_inner_blocks, n_outer_blocks = (
        F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_weight)
        for condition in (is_inner, ~is_inner)
    )
    with_block_counts = members.join(
        checkpoint_to_storage(
            members.groupBy("group").agg(
                n_inner_blocks.alias("inner"), n_outer_blocks.alias("outer")
            )
        ),
        "group",
    )
    id_hash = F.xxhash64("doc_id")
    n_inner_blocks = F.col("inner")
    n_outer_blocks = F.col("outer")
    block = F.when(
        is_inner, n_outer_blocks + F.pmod(id_hash, n_inner_blocks)
    ).otherwise(F.pmod(id_hash, n_outer_blocks))
    paired_blocks = F.sequence(
        F.lit(0), n_outer_blocks + F.when(is_inner, 0).otherwise(n_inner_blocks) - 1
    )
    replicated = (
        with_block_counts.filter(n_outer_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
    )
    low = F.least("block", "partner").alias("low")
    high = F.greatest("block", "partner").alias("high")
    # Repartition by tile: the join output is partitioned by group, so all of a group's tiles would run in one task.
    return replicated.select("group", low, high, "label", "text").repartition(
        "group", "low", "high"
    )


def _find_edges_in_tile(
    tile: pa.Table, shingle_words: int, threshold_pct: int
) -> pa.Table:
    """Return enough edges between labels to connect all similar members, using a matrix product to count overlaps."""
    shingle_to_id: dict[tuple, int] = {}
    shingle_sets = [
        [
            shingle_to_id.setdefault(shingle, len(shingle_to_id))
            for shingle in shingle_set(text, shingle_words)
        ]
        for text in tile["text"].cast(pa.binary()).to_pylist()
    ]
    sizes = np.array([*map(len, shingle_sets)])
    shingle_ids = np.concatenate(shingle_sets)
    is_shared = np.bincount(shingle_ids) > 1
    rows = group_ids_from_counts(sizes)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, is_shared.sum(), _COLUMNS_PER_CHUNK):
        in_chunk = (start <= columns) & (columns < start + _COLUMNS_PER_CHUNK)
        incidence = np.zeros(
            (len(shingle_sets), columns[in_chunk].max() - start + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    left_indices, right_indices = np.nonzero(
        _is_similar(intersection_sizes, sizes[:, None], sizes, threshold_pct)
    )
    labels = tile["label"].to_numpy()
    return pa.table(
        list(build_star_edges(labels[left_indices], labels[right_indices])),
        names=["doc_id", "pivot"],
    )


def _is_similar(
    common: ArrayLike, left_size: ArrayLike, right_size: ArrayLike, threshold_pct: int
) -> ArrayLike:
    return 100 * common >= threshold_pct * (left_size + right_size - common)
