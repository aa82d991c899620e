"""Secret detection using regex patterns and statistical randomness tests, built on DataFrame functions only.

Three patterns match known secret formats. Every other long token is tested against the null hypothesis that it was
drawn at random from its encoding's alphabet. Tokens for which the hypothesis is rejected are words, names or paths;
the rest are reported. The Benjamini-Hochberg procedure is applied separately per encoding and length class,
because the tests have far more power on long tokens than on short ones.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.frames import checkpoint_to_storage, text_or_empty

# Known secret formats: a credential assignment, a cloud access key and a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM_KIND = "random"
MIN_ASSIGNED_VALUE_LENGTH = 6

# Alphabets in ascending order of size. A token's encoding is the first one that contains all its characters.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
    "mixed": "+/-_" + digits + ascii_uppercase + ascii_lowercase,
}

# P-values are rounded up to a log-scale grid with this many steps per halving, so ranking avoids a global sort.
_STEPS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-64


def find_secrets(
    docs: DataFrame, min_token_length: int = 20, false_discovery_rate: float = 0.02
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of the secrets detected in each row.

    Spans are sorted by start, then by kind in ``SECRET_PATTERNS`` order, with ``RANDOM_KIND`` last. Each has a
    zero-based ``start`` and an exclusive ``end``, in code points, and a ``kind``; random spans also have an
    ``encoding`` and a ``p_value``. Spans of different kinds may overlap. Among the distinct tokens discarded as
    non-random, the expected fraction that are actually random is at most ``false_discovery_rate``.

    Every row is fully scanned and returned, even if its ID is null or duplicated. Null and empty texts have no
    spans, and an empty input returns no rows.
    """
    patterns = {
        **SECRET_PATTERNS,
        RANDOM_KIND: f"[A-Za-z0-9+/_-]{{{min_token_length},}}",
    }
    scanned = checkpoint_to_storage(_scan_patterns(docs, patterns))
    matches = _locate_matches(scanned)
    assigned_value = F.regexp_extract("token", SECRET_PATTERNS["assign"], 2)
    is_too_short = (F.col("kind") == "assign") & (
        F.length(assigned_value) < MIN_ASSIGNED_VALUE_LENGTH
    )
    pattern_matches = matches.filter((F.col("kind") != RANDOM_KIND) & ~is_too_short)
    scored_tokens = checkpoint_to_storage(
        with_randomness_p_value(matches.filter(F.col("kind") == RANDOM_KIND))
    )
    findings = pattern_matches.unionByName(
        filter_random_tokens(scored_tokens, false_discovery_rate),
        allowMissingColumns=True,
    )

    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "order", "end", "kind", "encoding", "p_value"))
    )
    spans = findings.groupBy("row").agg(
        F.transform(sorted_spans, lambda span: span.dropFields("order")).alias("spans")
    )
    docs_with_spans = scanned.select("row", "doc_id").join(spans, "row", "left")
    return docs_with_spans.select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def with_randomness_p_value(tokens: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding`` and the ``p_value`` for the hypothesis that it is random in that encoding.

    The uniformity, runs and serial correlation tests are combined with Simes' method, which allows correlated tests.
    """
    alphabets = F.create_map(
        *(F.lit(part) for entry in ENCODINGS.items() for part in entry)
    )
    with_encoding = tokens.withColumn("encoding", _detect_encoding(F.col("token")))
    with_alphabet = with_encoding.withColumn("alphabet", alphabets[F.col("encoding")])
    length = F.length("token").cast("double")
    alphabet_size = F.length("alphabet").cast("double")
    centred = F.transform(
        F.split("token", ""),
        lambda char: F.instr("alphabet", char) - (alphabet_size + 1) / 2,
    )
    neighbours = (F.slice("centred", start, F.size("centred") - 1) for start in (1, 2))
    with_products = with_alphabet.withColumn("centred", centred).withColumn(
        "products", F.zip_with(*neighbours, lambda left, right: left * right)
    )

    def squared_count(char: Column) -> Column:
        return (length - F.length(F.replace("token", char))) ** 2

    chi_squared = (
        _array_sum(F.transform(F.split("alphabet", ""), squared_count))
        * alphabet_size
        / length
        - length
    )
    # Wilson-Hilferty approximation: the cube root of a chi-squared variable is approximately normal.
    variance = 2 / (9 * (alphabet_size - 1))
    p_uniformity = _normal_tail(
        (F.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / F.sqrt(variance)
    )
    # A run ends where adjacent characters fall in different halves of the alphabet, which has probability 1/2.
    run_ends = F.size(F.filter("products", lambda product: product < 0))
    p_runs = 2 * _normal_tail(F.abs(2 * run_ends - (length - 1)) / F.sqrt(length - 1))
    p_serial = 2 * _normal_tail(
        F.abs(_array_sum(F.col("products")))
        * 12
        / (alphabet_size**2 - 1)
        / F.sqrt(length - 1)
    )

    with_p_values = with_products.withColumn(
        "tests", F.sort_array(F.array(p_uniformity, p_runs, p_serial))
    )
    p_combined = F.least(
        *(F.col("tests")[rank] * 3 / (rank + 1) for rank in range(3)), F.lit(1.0)
    )
    return with_p_values.select(*with_encoding.columns, p_combined.alias("p_value"))


def filter_random_tokens(
    scored_tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep the ``with_randomness_p_value`` rows not rejected by Benjamini-Hochberg. Duplicate tokens count once."""
    stratum_cols = ["encoding", "length_class"]
    step = F.floor(
        -F.log2(F.greatest("p_value", F.lit(_MIN_P_VALUE))) * _STEPS_PER_HALVING
    )
    binned = scored_tokens.withColumns(
        {"length_class": F.floor(F.log2(F.length("token"))), "step": step}
    )
    histogram = binned.groupBy(*stratum_cols, "step").agg(
        F.count_distinct("token").alias("tokens")
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    rank_fraction = F.sum("tokens").over(
        stratum_window.orderBy(F.desc("step"))
    ) / F.sum("tokens").over(stratum_window)
    is_rejected = (
        F.pow(2.0, -F.col("step") / _STEPS_PER_HALVING)
        <= rank_fraction * false_discovery_rate
    )
    # Small enough to broadcast: at most one row per encoding and power-of-two length class.
    cutoffs = (
        histogram.withColumn("rejects", is_rejected)
        .filter("rejects")
        .groupBy(*stratum_cols)
        .agg(F.min("step").alias("cut"))
    )
    with_cutoffs = binned.join(
        F.broadcast(checkpoint_to_storage(cutoffs)), stratum_cols, "left"
    )
    return with_cutoffs.filter(
        F.col("cut").isNull() | (F.col("step") < F.col("cut"))
    ).select(*scored_tokens.columns)


def _scan_patterns(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return each row's ``matches`` grouped by kind, with the ``gap`` length since the previous match of that kind."""
    text = F.col("text")
    tokens_by_kind = {
        kind: F.regexp_extract_all(text, F.lit(pattern), 0)
        for kind, pattern in patterns.items()
    }
    # Skip the slowest pattern unless the text contains one of the separators it requires.
    tokens_by_kind["assign"] = F.when(
        text.contains("=") | text.contains(":"), tokens_by_kind["assign"]
    )

    def build_matches(order: int, kind: str) -> Column:
        def to_match_struct(token: Column, gap: Column) -> Column:
            fields = {
                "order": F.lit(order),
                "kind": F.lit(kind),
                "token": token,
                "gap": F.length(gap),
            }
            return F.struct(*(field.alias(name) for name, field in fields.items()))

        gaps = F.slice(F.split(text, patterns[kind]), 1, F.size(kind))
        return F.when(
            F.size(kind) > 0, F.zip_with(kind, gaps, to_match_struct)
        ).otherwise(F.array())

    matches = F.concat(
        *(build_matches(order, kind) for order, kind in enumerate(patterns))
    )
    with_tokens = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        tokens_by_kind
    )
    return with_tokens.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches")
    )


def _locate_matches(scanned: DataFrame) -> DataFrame:
    matches = scanned.select(
        "row", F.posexplode("matches").alias("place", "match")
    ).select("row", "place", "match.*")
    end = F.sum(F.col("gap") + F.length("token")).over(
        Window.partitionBy("row", "kind").orderBy("place")
    )
    return matches.select(
        "row",
        "order",
        "kind",
        "token",
        (end - F.length("token")).alias("start"),
        end.alias("end"),
    )


def _detect_encoding(token: Column) -> Column:
    # Letter-only tokens use the mixed-case alphabet, so single-case words are not misclassified as base32 or base36.
    return reduce(
        lambda acc, name: acc.when(F.translate(token, ENCODINGS[name], "") == "", name),
        ENCODINGS,
        F.when(token.rlike("^[A-Za-z]+$"), "letters"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper-tail probability to within 0.3% (Borjesson and Sundberg, 1979)."""

    def approximate_tail(z: Column) -> Column:
        upper_tail = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    # Bind the score to a lambda argument so it is evaluated once, however often the formula references it.
    return F.transform(F.array(z_score), approximate_tail)[0]
