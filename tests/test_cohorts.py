from decimal import Decimal

import pytest

from patronage import EXPLORATORY, MAIN, STRICT
from patronage.operators import cohorts
from patronage.operators.cleaning import clean_lines
from patronage.plans import retention
from patronage.schemas import RETENTION_SCHEMA
from patronage.session import create_small_dataframe
from patronage.sources.workspace import Workspace
from tests.shop import write_input_tables, make_input_df, make_line
from tests.support import collect_records, rows


def compute_retention_cells(spark, lines, profile=MAIN):
    return cohorts.compute_retention(
        clean_lines(make_input_df(spark, lines), profile), profile
    )


def test_cohort_index_counts_calendar_months_and_omits_inactive_months(spark):
    lines = [
        make_line("1", day) for day in ("2010-12-31", "2011-01-01", "2011-03-15", None)
    ] + [make_line("2", None)]
    assert rows(compute_retention_cells(spark, lines)) == [
        ("2010-12", index, 1, 100) for index in (0, 1, 3)
    ]


@pytest.mark.parametrize(
    ("profile", "expected"), [(MAIN, "3.12"), (STRICT, "3.13"), (EXPLORATORY, "3.1")]
)
def test_retention_rate_rounds_ties_according_to_profile(spark, profile, expected):
    lines = [make_line(str(index), "2011-01-10") for index in range(32)] + [
        make_line("0", "2011-02-10")
    ]
    assert rows(compute_retention_cells(spark, lines, profile))[1] == (
        "2011-01",
        1,
        1,
        Decimal(expected),
    )


def test_retention_curve_weights_cohorts_equally_and_rounds_half_to_even(spark):
    cells = [
        ("2011-01", 1, 9000, Decimal("30.00")),
        ("2011-02", 1, 1, Decimal("11.09")),
    ]
    assert rows(
        cohorts.build_retention_curve(
            create_small_dataframe(spark, cells, RETENTION_SCHEMA)
        )
    ) == [(1, *map(Decimal, ("20.54", "11.09", "30")))]


def test_first_month_drop_is_null_when_month_one_is_missing(spark):
    retention_df = compute_retention_cells(
        spark, [make_line("1", "2011-01-10"), make_line("1", "2011-03-10")]
    )
    assert rows(cohorts.first_month_drop(retention_df)) == [(1, 2, 2, 100, None, None)]


def test_written_matrices_include_months_beyond_first_year(spark, tmp_path):
    lines = [
        make_line("1", "2009-01-10"),
        make_line("2", "2009-01-11"),
        make_line("1", "2011-03-10"),
    ]
    source = write_input_tables(tmp_path, raw_transactions=lines)
    workspace = Workspace(spark)
    assert rows(retention.cohort_count_matrix(spark, source, workspace)) == [
        ("2009-01", 2, *[None] * 12)
    ]
    retention.notebook_retention_matrix(spark, source, workspace)
    counts, rates = (
        collect_records(workspace.reports.read(name))
        for name in ("cohort_count_matrix", "retention_matrix")
    )
    assert counts == [{"cohort_month": "2009-01", "month_0": 2, "month_26": 1}]
    assert rates == [{"cohort_month": "2009-01", "Month 0": 100, "Month 26": 50}]


def test_early_repeat_is_one_to_thirty_days_after_first_purchase(spark):
    repeat_dates = {
        "same day": "2011-01-01",
        "day 30": "2011-01-31",
        "day 31": "2011-02-01",
    }
    lines = [
        make_line(customer_id, day)
        for customer_id, repeat_date in repeat_dates.items()
        for day in ("2011-01-01", repeat_date)
    ]
    assert rows(
        cohorts.early_repeat_retention(clean_lines(make_input_df(spark, lines)))
    ) == [
        (False, 0, 2, 2, 100),
        (False, 1, 2, 1, 50),
        (True, 0, 1, 1, 100),
        (True, 1, 1, 0, 0),
    ]


def test_retention_reports_match_stored_table(spark, odd_source):
    workspace = Workspace(spark)
    cells = rows(retention.cohort_retention(spark, odd_source, workspace))
    cohort_indexes = sorted({cell[1] for cell in cells})
    assert len(cohort_indexes) > 13
    assert rows(workspace.reports.read("retention_preview")) == cells[:30]
    assert [
        index for index, _ in rows(workspace.reports.read("retention_first_year"))
    ] == cohort_indexes[:13]
    expected_shape = (len({cell[0] for cell in cells}), len(cohort_indexes), len(cells))
    assert rows(workspace.reports.read("retention_shape"))[0][:3] == expected_shape
