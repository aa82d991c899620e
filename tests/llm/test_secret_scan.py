"""Secret scanning tests. All credentials in this file are fake."""

import random
import re

from patronage.llm.secret_scan import (
    ENCODINGS,
    find_secrets,
    filter_random_tokens,
    with_randomness_p_value,
)
from tests.llm.corpus import (
    collect_by_id,
    make_docs_df,
    collect_sorted_ids,
    make_edge_case_df,
    generate_text,
)
from tests.support import collect_records

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_known_secret_spans(text: str) -> list[tuple]:
    matches = [
        (match, "assign")
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
        if len(match[2]) >= 6
    ]
    matches += [
        (match, "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        (match, "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(
        ((*match.span(), kind) for match, kind in matches), key=lambda span: span[0]
    )


def test_known_pattern_spans_use_code_point_offsets(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_Key",
        "paſſword",
        ": ",
        "=",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
        "Z9" * 4,
        "0af3" * 3,
        "abcde",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)] + [
        "token: token: abcdefg",
        "secret=abcdef " * 5000,
    ]
    results = collect_by_id(find_secrets(make_docs_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = [
            (span["start"], span["end"], span["kind"])
            for span in results[doc_id]["spans"]
        ]
        assert [
            span for span in spans if span[2] != "random"
        ] == find_known_secret_spans(text)


def test_random_tokens_are_reported_and_structured_ones_are_not(spark):
    rng = random.Random(1)
    encoding_names = [
        name for name in ("hex", "base32", "base62", "base64") for _ in range(50)
    ]
    secrets = [
        "".join(rng.choices(ENCODINGS[name], k=rng.randint(32, 64)))
        for name in encoding_names
    ]
    non_secrets = [generate_text(seed, 12).replace(" ", "") for seed in range(100)]
    non_secrets += [
        "0" * 30,
        "0123456789" * 3,
        "ab12" * 8,
        "/usr/local/share/documentation/index",
        "MAXIMUM_NUMBER_OF_TRIES",
    ]
    results = collect_by_id(
        find_secrets(
            make_docs_df(spark, [f"é {token}." for token in secrets + non_secrets])
        )
    )
    random_spans = {
        doc_id: span
        for doc_id, row in results.items()
        for span in row["spans"]
        if span["kind"] == "random"
    }
    assert max(random_spans) < len(secrets) and len(random_spans) >= 195
    assert all(
        (span["start"], span["end"]) == (2, 2 + len(secrets[doc_id]))
        for doc_id, span in random_spans.items()
    )
    assert {span["encoding"] for span in random_spans.values()} >= set(encoding_names)


def test_p_values_of_random_tokens_are_close_to_uniform(spark):
    rng = random.Random(2)
    tokens_df = make_docs_df(
        spark, ["".join(rng.choices(ENCODINGS["hex"], k=64)) for _ in range(2000)]
    )
    p_values = [
        row["p_value"]
        for row in collect_records(
            with_randomness_p_value(tokens_df.withColumnRenamed("text", "token"))
        )
    ]
    assert 0.03 < sum(p < 0.05 for p in p_values) / len(p_values) < 0.07


def test_benjamini_hochberg_is_applied_per_length_bucket(spark):
    # 0.029 exceeds its own threshold of 0.025, but the step-up procedure rejects it along with 0.03.
    # The same p-value is not rejected among the long tokens.
    p_values = {20: [0.001, 0.029, 0.03, 0.5], 70: [0.029, 0.6, 0.7, 0.8]}
    rows = [
        (str(i) * length, "decimal", p)
        for length in p_values
        for i, p in enumerate(p_values[length])
    ]
    tokens_df = spark.createDataFrame(
        rows + rows[3:4] * 50, "token string, encoding string, p_value double"
    )
    actual = {
        (len(row["token"]), row["p_value"])
        for row in collect_records(filter_random_tokens(tokens_df, 0.05))
    }
    assert actual == {(20, 0.5), *((70, p) for p in p_values[70])}


def test_secret_scan_handles_edge_case_rows_and_empty_input(spark):
    result_df = find_secrets(make_edge_case_df(spark))
    assert collect_sorted_ids(result_df.filter("size(spans) = 0")) == [
        -6,
        1,
        1,
        2,
        3,
        4,
        5,
        5,
        None,
    ]
    assert find_secrets(make_docs_df(spark, [])).count() == 0
