import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm.components import connected_components
from patronage.llm.minhash import CirculantMinHash, hash_shingles
from patronage.llm.near_dedup import (
    _assign_tiles,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    collect_by_id,
    mutate_text,
    make_docs_df,
    collect_sorted_ids,
    make_edge_case_df,
    generate_text,
)
from tests.support import NO_BROADCAST_SETTINGS, settings


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_shingles(text: str, size: int) -> set[bytes]:
    words = text.encode().lower().split()
    return {
        b" ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {b""}


@pytest.mark.parametrize(("size", "block_weight"), [(2, 5000), (5, 1 << 17)])
def test_components_match_all_pairs_jaccard_comparison(spark, size, block_weight):
    original = generate_text(0, 100)
    chain_words = generate_text(1, 400).split()
    passage = generate_text(2, 60)
    texts = [mutate_text(original, seed, seed % 9) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{passage} {generate_text(seed, seed % 25)}" for seed in range(200, 260)]
    texts += [
        "a b c d e",
        "a b c d e f",
        "Ka",
        " kA\n",
        "É",
        "é",
        "",
        " ",
        "a b a b a",
        "b a b",
    ]
    random.Random(0).shuffle(texts)
    shingles = [reference_shingles(text, size) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    expected = {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }
        for doc_id, min_id in reference_connected_components(
            range(len(texts)), edges
        ).items()
    }
    assert (
        collect_by_id(
            find_near_duplicates(
                make_docs_df(spark, texts), size, block_weight=block_weight
            )
        )
        == expected
    )


def test_large_group_tiles_span_partitions_and_skip_same_component_block_pairs(spark):
    members_df = spark.range(2000).selectExpr(
        "0L group", "id doc_id", "if(id < 1999, 0, id) label", "88L size", "'' text"
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        tiles = (
            _assign_tiles(members_df, block_weight=30_000)
            .selectExpr("low", "spark_partition_id() task")
            .toArrow()
        )
    assert len(tiles["task"].unique()) > 4
    assert tiles["low"].unique().to_pylist() == [0] and len(tiles) == 2000 + 40


def test_each_signature_value_is_minimum_under_one_circular_shift():
    minhash = CirculantMinHash(bands=4, rows=3, space_bits=6)
    initial_perm, circulant_perm = minhash.permutations()
    shingle_hashes = list(hash_shingles(pa.array([generate_text(0, 12)]), 2))
    expected = [
        np.roll(circulant_perm[:64], -shift)[
            initial_perm[shingle_hashes[0] >> 58]
        ].min()
        for shift in range(12)
    ]
    assert sorted(initial_perm) == sorted(circulant_perm[:64]) == list(range(64))
    assert (
        minhash.signatures(shingle_hashes, initial_perm, circulant_perm)[0].tolist()
        == expected
    )


def test_long_paths_and_star_graphs_are_connected_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 240)
    edges = [
        *pairwise(nodes[:100]),
        *((nodes[100], node) for node in nodes[100:200]),
        *pairwise(sorted(nodes[200:])),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["a", "b"])
    ).repartition(4)
    actual = {
        node: row["component"]
        for node, row in collect_by_id(
            connected_components(edges_df, 80), "node"
        ).items()
    }
    assert actual == {
        node: min_id
        for node, min_id in reference_connected_components(nodes, edges).items()
        if node != min_id
    }


def test_dedup_handles_edge_case_rows(spark):
    docs_df = make_edge_case_df(spark)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_ids(deduped_df) == [-6, 1, 3, 4, 5, None]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).count() == 0
