from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.llm.substring_dedup import WordWindowSearch, remove_repeated_passages
from patronage.llm.suffix_dedup import remove_seen_bytes
from tests.llm.corpus import collect_by_id, mutate_text, make_docs_df, generate_text


@pytest.fixture
def dealt(spark, monkeypatch) -> Counter:
    """Track the shuffle volume of repartitions by column name: row count, size as JSON and bytes of text."""
    shuffle_metrics = Counter()
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition

    def repartition_with_metrics(df, *args):
        if isinstance(args[0], str):
            json_size = F.sum(F.length(F.to_json(F.struct("*"))))
            shuffle_metrics.update(
                df.agg(
                    F.count("*").alias("rows"), F.zeroifnull(json_size).alias("size")
                )
                .first()
                .asDict()
            )
            if "text" in df.columns:
                texts_df = df.select(F.explode("text").alias("text"))
                shuffle_metrics["text"] += texts_df.agg(
                    F.zeroifnull(F.sum(F.length("text")))
                ).first()[0]
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_with_metrics)
    return shuffle_metrics


def test_unique_passages_are_not_shuffled(spark, dealt):
    texts = [generate_text(seed, 2000) for seed in range(60)]
    texts.append(" ".join(texts[7].split()[100:135]))
    results = collect_by_id(remove_repeated_passages(make_docs_df(spark, texts)))
    assert {
        doc_id: row["n_removed"] for doc_id, row in results.items() if row["n_removed"]
    } == {7: 35, 60: 35}
    assert dealt["size"] < sum(map(len, texts))


def test_single_window_duplicate_is_found_regardless_of_minimiser_position(spark):
    windows = [generate_text(seed, 35) for seed in range(200)]
    texts = [
        f"{generate_text(1000 + i, 20)} x {window} x {generate_text(2000 + i, 20)}"
        for i, window in enumerate(windows)
    ]
    texts += [
        f"y {window} y {generate_text(3000 + i, i % 30)}".replace(" ", "\n ")
        for i, window in enumerate(windows)
    ]
    texts += [mutate_text(window, i, 1) for i, window in enumerate(windows)]
    results = collect_by_id(
        remove_repeated_passages(
            make_docs_df(spark, texts), WordWindowSearch(slab_bytes=20_000)
        )
    )
    assert [results[doc_id]["n_removed"] for doc_id in range(600)] == [35] * 400 + [
        0
    ] * 200


def test_shuffle_row_count_stays_low_when_all_byte_windows_are_duplicates(spark, dealt):
    texts = [generate_text(seed, 4000) for seed in range(20)] * 2
    results = collect_by_id(remove_seen_bytes(make_docs_df(spark, texts)))
    assert [results[doc_id]["kept"].decode() for doc_id in range(40)] == texts[:20] + [
        ""
    ] * 20
    assert dealt["rows"] < sum(map(len, texts)) / 200


def test_near_duplicates_are_shuffled_without_segment_overlap(spark, dealt):
    originals = [generate_text(seed, 1000) for seed in range(20)]
    texts = originals + [
        mutate_text(text, seed, 5) for seed, text in enumerate(originals)
    ]
    results = collect_by_id(remove_seen_bytes(make_docs_df(spark, texts)))
    assert [results[doc_id]["kept"].decode() for doc_id in range(20)] == originals
    assert all(
        results[doc_id]["kept"].count(b"x") == 5 and len(results[doc_id]["kept"]) < 300
        for doc_id in range(20, 40)
    )
    assert dealt["text"] < 1.1 * sum(map(len, texts))


def test_more_shuffle_partitions_do_not_inflate_block_count(spark, dealt):
    docs_df = make_docs_df(spark, [generate_text(seed, 500) for seed in range(20)] * 2)
    conf_key = "spark.sql.shuffle.partitions"
    expected = collect_by_id(remove_seen_bytes(docs_df))
    baseline_row_count = dealt.pop("rows")
    original_partitions = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 20 * int(original_partitions))
    try:
        assert collect_by_id(remove_seen_bytes(docs_df)) == expected
    finally:
        spark.conf.set(conf_key, original_partitions)
    assert dealt["rows"] < 2 * baseline_row_count
