"""Check reports against hand-computed results for a small dataset, independently of the reference SQL.

Recency, frequency and monetary value are: customer 1 (1, 3, 200), 2 (10, 2, 50.01), 3 and 4 tied at (40, 1, 30), and
5 (null, 0, 10). The resulting RFM codes are 444, 333, 211, 221 and 111.
"""

from datetime import date
from decimal import Decimal

import pytest

from patronage.operators import distributions
from patronage.plans import quality, retention, segmentation
from patronage.schemas import CUSTOMER_METRICS_SCHEMA, TEXT, table
from patronage.session import create_small_dataframe
from tests.shop import write_input_tables, make_line
from tests.support import rows


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    lines = [
        make_line("1", "2011-08-15", "a", "100"),
        make_line("1", "2011-10-20", "b", "50"),
        make_line("1", "2011-12-09", "c", "50"),
        make_line("1", None, "C1", "10", quantity=-2),
        make_line("2", "2011-08-20 09:00", "d", "20"),
        make_line("2", "2011-08-20 17:00", "d", "20"),
        make_line("2", "2011-11-30", "e", "10.01"),
        make_line("3", "2011-10-31", "f", "30"),
        make_line("4", "2011-10-31", "g", "30", description=None),
        *[make_line("5", None, None, "5")] * 2,
        make_line("6", "2011-10-31", "C2", "4", quantity=-1),
    ]
    source = write_input_tables(
        tmp_path_factory.mktemp("by_hand"), raw_transactions=lines
    )

    def normalize_value(value: object) -> object:
        return (
            float(value)
            if isinstance(value, Decimal)
            else str(value) if isinstance(value, date) else value
        )

    return lambda job: [
        tuple(map(normalize_value, row)) for row in rows(job(spark, source))
    ]


@pytest.fixture(scope="module")
def scores(spark):
    customer_data = [
        ("1", None, 10, "Loyal"),
        ("2", 5, 10, "Loyal"),
        ("3", 5, 110, "Loyal"),
        ("4", 1, 110, "Champions"),
    ]
    customers = [
        (customer_id, recency_days, 2, Decimal(spend), segment)
        for customer_id, recency_days, spend, segment in customer_data
    ]
    return create_small_dataframe(
        spark, customers, table(CUSTOMER_METRICS_SCHEMA, segment=TEXT)
    )


def test_segment_summary(report):
    assert report(segmentation.segment_summary) == [
        ("At-Risk", 2, 40, 1, 30, 60, 18.7, 40),
        ("Champions", 1, 1, 3, 200, 200, 62.5, 20),
        ("Dormant", 1, None, 0, 10, 10, 3.1, 20),
        ("Loyal", 1, 10, 2, 50.01, 50.01, 15.6, 20),
    ]


def test_net_spend(report):
    assert report(quality.net_spend) == [
        ("1", 200, 1, 20, 180),
        ("2", 50.01, 0, 0, 50.01),
        ("3", 30, 0, 0, 30),
        ("4", 30, 0, 0, 30),
        ("5", 10, 0, 0, 10),
        ("6", 0, 1, 4, -4),
    ]


def test_repeated_line_audit(report):
    assert report(quality.repeated_line_audit) == [
        (None, "500", "BLUE MUG", 1, None, 5, "5", "United Kingdom", 5, 2, 5),
        ("d", "500", "BLUE MUG", 1, "2011-08-20", 20, "2", "United Kingdom", 20, 2, 20),
    ]


def test_revenue_concentration(report):
    assert [
        row
        for row in report(segmentation.revenue_concentration)
        if row[0] in (1, 20, 21, 60, 61, 100)
    ] == [
        (1, 1, 200, 200, 62.5),
        (20, 1, 200, 200, 62.5),
        (21, 2, 250.01, 50.01, 78.1),
        (60, 3, 280.01, 30, 87.5),
        (61, 4, 310.01, 30, 96.9),
        (100, 5, 320.01, 10, 100),
    ]


def test_segment_history(report):
    assert report(segmentation.segment_history) == [
        ("1", "2011-09-01", "2011-11-01", "At-Risk"),
        ("1", "2011-11-01", "2011-12-01", "Champions"),
        ("1", "2011-12-01", "2011-12-10", "Loyal"),
        ("1", "2011-12-10", None, "Champions"),
        ("2", "2011-09-01", "2011-11-01", "Loyal"),
        ("2", "2011-11-01", "2011-12-01", "At-Risk"),
        ("2", "2011-12-01", "2011-12-10", "Champions"),
        ("2", "2011-12-10", None, "Loyal"),
        ("3", "2011-11-01", "2011-12-01", "Loyal"),
        ("3", "2011-12-01", None, "At-Risk"),
        ("4", "2011-11-01", "2011-12-01", "Loyal"),
        ("4", "2011-12-01", None, "At-Risk"),
    ]


def test_segment_migration(report):
    assert report(segmentation.segment_migration) == [
        ("At-Risk", "Champions", 1, 200, 100),
        ("Loyal", "Loyal", 1, 50.01, 100),
        ("New", "At-Risk", 2, 60, 66.7),
        ("New", "Dormant", 1, 10, 33.3),
    ]


def test_variant_disagreement(report):
    assert report(segmentation.variant_disagreement) == [
        ("At-Risk", "Absent", "At-Risk", 1, False),
        ("At-Risk", "Dormant", "At-Risk", 1, False),
        ("Champions", "Champions", "Champions", 1, True),
        ("Dormant", "Absent", "Dormant", 1, False),
        ("Loyal", "Loyal", "Loyal", 1, True),
    ]


def test_cohort_revenue(report):
    assert report(retention.cohort_revenue) == [
        ("2011-08", 0, 2, 140, 140, 70),
        ("2011-08", 2, 2, 50, 190, 95),
        ("2011-08", 3, 2, 10.01, 200.01, 100),
        ("2011-08", 4, 2, 50, 250.01, 125),
        ("2011-10", 0, 2, 60, 60, 30),
    ]


def test_retention_by_segment(report):
    assert report(retention.retention_by_segment) == [
        ("At-Risk", "2011-10", 0, 2, 2, 100),
        ("Champions", "2011-08", 0, 1, 1, 100),
        ("Champions", "2011-08", 2, 1, 1, 100),
        ("Champions", "2011-08", 4, 1, 1, 100),
        ("Loyal", "2011-08", 0, 1, 1, 100),
        ("Loyal", "2011-08", 3, 1, 1, 100),
    ]


def test_segment_scatter(scores):
    assert rows(distributions.build_scatter_points(scores)) == [
        ("1", "Loyal", None, 2, 10),
        ("2", "Loyal", 5, 2, 10),
        ("3", "Loyal", 5, 2, 104),
        ("4", "Champions", 1, 2, 110),
    ]


def test_segment_density(scores):
    # Only the monetary values 10, 10 and 110 vary. Their standard deviation is 57.735, so the KDE bandwidth is 46.346.
    density_curve = rows(
        distributions.estimate_densities(distributions.count_capped_values(scores))
    )
    assert [row[:3] for row in density_curve] == [
        ("Loyal", "monetary_value", point) for point in range(100)
    ]
    assert [*density_curve[0][3:], *density_curve[99][3:]] == pytest.approx(
        [10, 0.0060184, 110, 0.0034289], rel=1e-4
    )
