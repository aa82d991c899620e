"""Check that physical plans have the properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from patronage.operators.conversion import convert_worksheets
from patronage.plans import distributions, quality, retention, segmentation, stages
from patronage.schemas import LONG, table
from patronage.sources.inputs import read_input
from patronage.sources.workbooks import INVOICE_SHEET
from patronage.sources.workspace import Workspace
from tests.support import NO_BROADCAST_SETTINGS, rows, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each shuffle, in execution order."""
    matches = re.findall(
        r" Exchange \w+partitioning\((.*), \d+\)|(?<= Exchange )SinglePartition", plan
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in reversed(matches)]


def test_metrics_push_down_filters_and_shuffle_by_invoice_before_customer(
    spark, odd_source
):
    plan = get_executed_plan(segmentation.rfm_metrics(spark, odd_source))
    pushed_filters = plan.partition("PushedFilters")[2]
    for predicate in (
        "EqualTo(country,United Kingdom)",
        "GreaterThan(quantity,0)",
        "StringStartsWith(invoice_no,C)",
    ):
        assert predicate in pushed_filters
    assert get_shuffle_keys(plan) == ["customer_id, invoice_no", "customer_id"]


def test_monthly_revenue_prunes_unused_columns(spark, odd_source):
    read_schema = get_executed_plan(
        quality.monthly_revenue(spark, odd_source)
    ).partition("ReadSchema: ")[2]
    assert re.findall(r"(\w+):", read_schema) == [
        "quantity",
        "invoice_date",
        "unit_price",
    ]


@pytest.mark.parametrize(
    "job",
    [
        quality.cleaning_funnel,
        quality.net_spend,
        distributions.rfm_quantiles,
        segmentation.revenue_concentration,
        retention.cohort_revenue,
        retention.second_purchase_effect,
    ],
)
def test_lines_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, odd_source, job
):
    plan = get_executed_plan(job(spark, odd_source))
    assert plan.count("FileScan") == 1
    assert "HashAggregate" in plan.partition("FileScan")[0].rpartition(" Exchange ")[2]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_cohorts_aggregate_by_month_before_shuffling_by_customer(spark, odd_source):
    plan = get_executed_plan(retention.customer_active_months(spark, odd_source))
    assert get_shuffle_keys(plan) == ["customer_id, active_month", "customer_id"]


def test_scoring_is_a_projection_over_materialized_customers(spark, odd_source):
    assert not re.search(
        "Exchange|Join|Window",
        get_executed_plan(segmentation.notebook_rfm_scores(spark, odd_source)),
    )


def test_cells_are_parsed_once_and_only_for_selected_sheet(spark, odd_source):
    plan = get_executed_plan(
        convert_worksheets(
            read_input(spark, odd_source, "worksheet_rows"), [INVOICE_SHEET]
        ).accepted
    )
    assert f"EqualTo(sheet_name,{INVOICE_SHEET})" in plan
    assert not re.search("Filter .*RLIKE|Exchange", plan)


def test_load_scans_worksheet_rows_once(spark, odd_source, monkeypatch):
    worksheet_df = read_input(spark, odd_source, "worksheet_rows")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    monkeypatch.setattr(
        stages,
        "read_input",
        lambda *_: worksheet_df.mapInArrow(count_rows, worksheet_df.schema),
    )
    assert stages.load_worksheet_rows(Workspace(spark), odd_source).count() > 0
    assert rows_scanned.value == worksheet_df.count()


def test_new_keys_are_found_without_shuffling_stored_keys(spark):
    key_store = Workspace(spark).bucketed_keys("seen", table(id=LONG))
    key_store.add(spark.range(100), 0)
    key_store.add(spark.range(500, 600), 1)
    new_keys_df = key_store.add(spark.range(98, 102), 1)
    assert rows(new_keys_df) == [(100,), (101,)]
    assert "Exchange" not in get_executed_plan(new_keys_df)
