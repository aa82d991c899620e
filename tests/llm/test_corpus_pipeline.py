import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    mutate_text,
    make_docs_df,
    collect_sorted_ids,
    make_edge_case_df,
    generate_text,
)


def write_docs(directory, docs_df) -> str:
    docs_df.write.parquet(f"{directory}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": [generate_text(9, 30), None]}),
        f"{directory}/benchmark.parquet",
    )
    return str(directory)


def test_each_stage_drops_expected_documents_with_edge_case_rows(spark, tmp_path):
    texts = [
        generate_text(7, 300),
        mutate_text(generate_text(7, 300), 0, 2),
        f"{generate_text(8, 50)} {generate_text(9, 30)}",
        generate_text(6, 40, "cc"),
    ]
    extra_df = make_docs_df(spark, texts, ids=[10, 11, 12, 13], source=["web"] * 4)
    docs_df = make_edge_case_df(spark).unionByName(extra_df, allowMissingColumns=True)
    mixed_df = corpus_pipeline.run(
        spark, write_docs(tmp_path, docs_df), f"{tmp_path}/out"
    )
    *filtered_dfs, _ = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage_df.columns == docs_df.columns for stage_df in filtered_dfs)
    assert [collect_sorted_ids(stage_df) for stage_df in filtered_dfs] == [
        [-6, 1, 1, 2, 5, 5, 10, 11, 12, None],
        [-6, 1, 5, 10, 11, 12, None],
        [-6, 1, 5, 10, 12, None],
        [-6, 1, 5, 10, None],
    ]
    assert collect_sorted_ids(mixed_df) == [-6, 1, 1, 1, 5, 5, 5, 10, 10, 10]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_docs(tmp_path, make_docs_df(spark, [], lang=[], source=[]))
        ).count()
        == 0
    )
