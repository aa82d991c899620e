"""Small test corpora. All words, languages and documents are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta to".split(),
    "bb": "ber den sch ung ver ich lich ein auf ö".split(),
    "cc": "да ло ве ми ря жу ко ны ше по".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = """name value level position width kept keep_id row size key range count score verdict label rank
    bucket pivot node parent place epoch taken weight spans kind token lang_pred hex assign word leaks""".split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def make_docs_df(
    spark: SparkSession, texts: list, ids: list | None = None, **string_columns: list
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs are sequential from 0 unless ``ids`` is given."""
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **string_columns}.items()
    }
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, **columns})).repartition(
        3
    )


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, duplicate rows, IDs and texts, a very long text and colliding column names."""
    duplicate_text = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    rows = [
        (1, duplicate_text, "aa", "web"),
        (1, duplicate_text, "aa", "web"),
        (2, duplicate_text, None, None),
        (3, None, "aa", "web"),
        (4, "", "aa", "books"),
        (5, "ka kima", "aa", "web"),
        (5, "ka muto", "aa", "web"),
        (None, generate_text(3, 60), "aa", "web"),
        (-6, long_text, "aa", "books"),
    ]
    ids, texts, languages, sources = map(list, zip(*rows, strict=True))
    extra_columns = {
        name: ["extra"] * len(rows) for name in [*COLLIDING_COLUMNS, "dotted.name"]
    }
    return make_docs_df(
        spark, texts, ids, lang=languages, source=sources, **extra_columns
    )


def collect_by_id(df: DataFrame, key_column: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_sorted_ids(df: DataFrame) -> list:
    return sorted(
        df.select("doc_id").toArrow()["doc_id"].to_pylist(),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
