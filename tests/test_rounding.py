import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from patronage.functions.rounding import (
    percentage,
    divide_and_round,
    exact_sample_stddev,
)
from patronage.profiles import Rounding

CENT = Decimal("0.01")
DECIMAL_ROUNDING_MODES = {
    Rounding.HALF_EVEN: ROUND_HALF_EVEN,
    Rounding.HALF_UP: ROUND_HALF_UP,
}


@pytest.mark.parametrize("decimals", [1, 2])
@pytest.mark.parametrize(("rounding", "rule"), DECIMAL_ROUNDING_MODES.items())
def test_divide_and_round_avoids_double_rounding(spark, decimals, rounding, rule):
    pairs = [
        (Decimal(dividend), Decimal(divisor))
        for dividend in range(-70, 71)
        for divisor in (-8, 3, 4, 8, 20, 200)
    ]
    # Add quotients too close to a rounding tie for double or decimal division to distinguish.
    pairs += [
        (Decimal(tie) * 10**16 + delta, Decimal(10**19))
        for tie in (125, 135, 250)
        for delta in (-CENT, 0, CENT)
    ]
    df = spark.createDataFrame(pairs, "top decimal(22,2), bottom decimal(22,2)")
    actual = df.select(
        "top",
        "bottom",
        divide_and_round(F.col("top"), F.col("bottom"), decimals, rounding),
    ).collect()
    with localcontext(prec=60):
        for dividend, divisor, quotient in actual:
            assert quotient == (dividend / divisor).quantize(
                Decimal(1).scaleb(-decimals), rule
            ), (dividend, divisor)


def test_percentage_rounds_ties_and_returns_null_for_zero_or_null_total(spark):
    one = F.lit(1)
    null_total = F.lit(None).cast("long")
    percentages = [
        percentage(one, F.lit(32), 2),
        percentage(one, F.lit(32), 2, Rounding.HALF_UP),
        percentage(one, F.lit(0), 2),
        percentage(one, null_total, 2),
    ]
    assert tuple(spark.range(1).select(*percentages).first()) == (
        Decimal("3.12"),
        Decimal("3.13"),
        None,
        None,
    )


def test_sample_stddev_is_exact_for_rounding_ties_and_large_counts(spark):
    rng = random.Random(1)
    samples = [{0: 3, spread: 1} for spread in range(1, 12)]
    samples += [
        {10**15: 3, 10**15 + 3: 1},
        {-7: 3, 0: 1},
        {5: 9},
        {100: 10**13, 3_000_000: 10**9, -600: 10**11},
    ]
    samples += [
        {rng.randrange(-999, 999): rng.randrange(1, 4) for _ in range(4)}
        for _ in range(200)
    ]
    power_sums = [
        [
            sum(count * value**power for value, count in sample.items())
            for power in range(3)
        ]
        for sample in samples
    ]
    df = spark.createDataFrame(
        [
            (n, Decimal(total), Decimal(sum_squares))
            for n, total, sum_squares in [*power_sums, (1, 5, 25)]
        ],
        "n long, total decimal(38,0), squares decimal(38,0)",
    )
    with localcontext(prec=80):
        for n, total, sum_squares, actual in df.select(
            "*", exact_sample_stddev(*map(F.col, df.columns))
        ).collect():
            stddev = (
                ((n * sum_squares - total**2) / (n * (n - 1))).sqrt() if n > 1 else None
            )
            assert actual == (
                stddev and (stddev * CENT).quantize(CENT, ROUND_HALF_EVEN)
            ), (n, total, sum_squares)
