from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from patronage import EXPLORATORY, MAIN, STRICT
from patronage.operators.cleaning import clean_lines
from patronage.operators.profiling import build_cleaning_funnel
from patronage.plans import quality, stages
from patronage.sources.workspace import Workspace
from tests.shop import write_input_tables, make_input_df, make_line
from tests.support import rows, settings

ALL_PROFILES = {MAIN, STRICT, EXPLORATORY}

# Each case is (overrides applied to a valid line, profiles expected to keep the line).
CLEANING_CASES = [
    ({}, ALL_PROFILES),
    ({"invoice_no": "C100"}, set()),
    ({"invoice_no": "c100"}, ALL_PROFILES),
    ({"invoice_no": " C100"}, ALL_PROFILES),
    ({"invoice_no": None}, {MAIN, EXPLORATORY}),
    ({"stock_code": None}, {MAIN, EXPLORATORY}),
    ({"description": None}, {MAIN, EXPLORATORY}),
    ({"invoice_date": None}, ALL_PROFILES),
    ({"customer_id": None}, set()),
    ({"customer_id": ""}, {EXPLORATORY}),
    ({"customer_id": " "}, ALL_PROFILES),
    ({"quantity": 0}, set()),
    ({"quantity": None}, set()),
    ({"quantity": -1, "unit_price": Decimal(-1)}, set()),
    ({"unit_price": Decimal(0)}, set()),
    ({"country": "France"}, set()),
    ({"country": "United Kingdom "}, set()),
    ({"country": None}, set()),
    ({"stock_code": "POST"}, {EXPLORATORY}),
    ({"stock_code": "m"}, ALL_PROFILES),
    ({"description": "LaTEst mug"}, {EXPLORATORY}),
    ({"description": "TEſT"}, ALL_PROFILES),
]


@pytest.mark.parametrize(
    "profile", [MAIN, STRICT, EXPLORATORY], ids=["main", "strict", "exploratory"]
)
def test_each_profile_keeps_expected_lines(spark, profile):
    lines = [
        {"line_id": line_id, **make_line(**overrides)}
        for line_id, (overrides, _) in enumerate(CLEANING_CASES)
    ]
    cleaned_df = clean_lines(
        make_input_df(spark, lines, "invoice_feed"), profile
    ).select("line_id")
    assert rows(cleaned_df) == [
        (line_id,)
        for line_id, (_, accepting_profiles) in enumerate(CLEANING_CASES)
        if profile in accepting_profiles
    ]


def test_only_exploratory_profile_preserves_time_of_day(spark):
    raw_df = make_input_df(spark, [make_line(quantity=3)])
    actual = [
        rows(clean_lines(raw_df, profile).select("invoice_date", "line_revenue"))
        for profile in (MAIN, EXPLORATORY)
    ]
    assert actual == [
        [(date(2011, 6, 1), Decimal("7.50"))],
        [(datetime(2011, 6, 1, 12), Decimal("7.50"))],
    ]


def test_country_filter_is_configurable(spark):
    raw_df = make_input_df(
        spark, [make_line("home"), make_line("abroad", country="France")]
    )
    assert rows(
        clean_lines(raw_df, replace(MAIN, country="France")).select("customer_id")
    ) == [("abroad",)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_revenue_overflow_fails_job(spark, tmp_path, ansi):
    source = write_input_tables(
        tmp_path, raw_transactions=[make_line(quantity=1000, price="10000000")]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="out of range"
    ):
        quality.clean_transactions(spark, source)


def test_revenue_overflow_in_dropped_line_does_not_fail_job(spark, tmp_path):
    source = write_input_tables(
        tmp_path,
        raw_transactions=[
            make_line(),
            make_line(invoice="C1", quantity=1000, price="10000000"),
        ],
    )
    workspace = Workspace(spark)
    assert quality.clean_transactions(spark, source, workspace).count() == 1
    assert rows(workspace.reports.read("cleaning_counts")) == [(2, 1, 1)]


def test_validation_fails_when_cleaning_outputs_invalid_line(spark, monkeypatch):
    def clean_and_corrupt_quantity(raw_df, profile):
        return clean_lines(raw_df, profile).replace(1, 0, "quantity")

    monkeypatch.setattr(stages, "clean_lines", clean_and_corrupt_quantity)
    with pytest.raises(RuntimeError, match="'bad_quantity': 1"):
        stages.clean_and_validate(
            Workspace(spark), make_input_df(spark, [make_line()]), STRICT
        )


def test_exploratory_funnel_has_four_filters(spark):
    raw_df = make_input_df(
        spark,
        [
            make_line(),
            make_line(""),
            make_line(None),
            make_line(invoice="C1"),
            make_line("2", country="UK"),
        ],
    )
    assert rows(build_cleaning_funnel(raw_df, EXPLORATORY)) == [
        (0, "raw", 5, 0, 3),
        (1, "cancellation", 4, 1, 3),
        (2, "customer", 3, 1, 3),
        (3, "amounts", 3, 0, 3),
        (4, "country", 2, 1, 2),
    ]
