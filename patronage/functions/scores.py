"""Quartile scores from 1 to 4, and the total, code and segment derived from them."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.profiles import SEGMENTS


def _score_from_conditions(conditions: Iterable[Column]) -> Column:
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(1)
    )


def score_at_most(value: Column, thresholds: Sequence[Column]) -> Column:
    """Score a lower-is-better value as 1 plus the number of thresholds it does not exceed. Null scores 1."""
    return _score_from_conditions(value <= threshold for threshold in thresholds)


def score_above(value: Column, thresholds: Sequence[Column]) -> Column:
    """Score a higher-is-better value. A value equal to a threshold gets the lower score. Null scores 1."""
    return _score_from_conditions(value > threshold for threshold in thresholds)


def score_at_least(value: Column, thresholds: Sequence[Column]) -> Column:
    """Score a higher-is-better value. A value equal to a threshold gets the higher score. Null scores 1."""
    return _score_from_conditions(value >= threshold for threshold in thresholds)


def assign_segment(total: Column, min_scores: Sequence[int]) -> Column:
    """Return the best segment whose minimum score is met by ``total``."""
    matches = [
        F.when(total >= min_score, name)
        for name, min_score in zip(SEGMENTS[:-1], min_scores, strict=True)
    ]
    return F.coalesce(*matches, F.lit(SEGMENTS[-1]))


def segment_rank(segment: Column | str) -> Column:
    """Return the segment's rank, from 1 (best) to 4 (worst)."""
    segment_col = F.col(segment) if isinstance(segment, str) else segment
    return F.array_position(F.lit(list(SEGMENTS)), segment_col).cast("int")


def numeric_id_order(customer_id: Column) -> list[Column]:
    """Return sort keys that order all-digit ids of any length numerically, followed by all other ids."""
    digits = F.when(customer_id.rlike(r"\A[0-9]+\z"), F.ltrim(customer_id, F.lit("0")))
    return [digits.isNull(), F.length(digits), digits, customer_id]
