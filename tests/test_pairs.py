import random
from collections import Counter
from itertools import product

import pytest

from patronage.operators.pairs import MAX_PAIRS_PER_CHUNK, count_cooccurrences
from tests.support import rows, settings


@pytest.mark.parametrize("at_once", [20, MAX_PAIRS_PER_CHUNK])
def test_cooccurrence_counts_match_brute_force(spark, at_once):
    rng = random.Random(0)
    itemsets = [
        sorted(rng.sample(range(40), rng.randrange(12))) for _ in range(200)
    ] + [list(range(40)), [99], []]
    counts = Counter(
        pair for itemset in itemsets for pair in product(itemset, repeat=2)
    )
    expected = []
    for item in range(40):
        cooccurring_items = sorted(
            set(range(40)) - {item}, key=lambda other: (-counts[item, other], other)
        )
        expected.append(
            (
                item,
                cooccurring_items,
                [counts[item, other] for other in cooccurring_items],
                counts[item, item],
            )
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            rows(
                count_cooccurrences(
                    spark.createDataFrame(zip(itemsets), "numbers array<int>"), at_once
                )
            )
            == expected
        )
