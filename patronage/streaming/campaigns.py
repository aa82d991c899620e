"""Streaming jobs that schedule follow-up offers and win-back triggers for marketing campaigns."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.cleaning import clean_lines, filter_dated_lines
from patronage.operators.marketing import (
    LAPSE_DAYS,
    build_followup_offer_columns,
    find_lapses,
)
from patronage.plans.common import get_cleaned_lines
from patronage.profiles import MAIN, Profile
from patronage.schemas import DATE, TEXT, table
from patronage.scratch import cached
from patronage.session import create_small_dataframe
from patronage.sources.batches import TOMBSTONE_COLUMN
from patronage.sources.inputs import stream_input
from patronage.sources.workspace import Target, Workspace
from patronage.streaming.common import read_purchase_stream, get_or_create_history_table
from patronage.streaming.runtime import write_stream_updates
from patronage.streaming.state import accumulate_day_sets

PURCHASE_DAYS_SCHEMA = table(customer_id=TEXT, invoice_date=DATE)
TRIGGERS_SCHEMA = table(
    customer_id=TEXT, last_purchase=DATE, trigger_date=DATE, returned_on=DATE
)
CLOCK_SCHEMA = table(today=DATE)


def stream_followup_offers(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Schedule an offer 7 to 14 days after a customer's first purchase, unless they buy again before then.

    Returns every customer who is in the feed but not in the history, with their first two purchase
    dates. Late-arriving lines update these dates and the offer window.
    """
    workspace = Workspace.at(spark, target)
    known_customers_table = get_or_create_history_table(
        workspace,
        "history_customers",
        table(customer_id=TEXT),
        lambda: get_cleaned_lines(spark, source, profile)
        .select("customer_id")
        .distinct(),
    )
    purchase_days = _select_purchase_days(read_purchase_stream(spark, source, profile))
    offers = (
        purchase_days.unionByName(
            known_customers_table.stream_batch(0).withColumn("known", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_set("invoice_date")).alias("days"),
            F.count("known").alias("known"),
        )
        .filter(F.col("known") == 0)
        .select("customer_id", *build_followup_offer_columns(F.col("days")))
    )
    output_table = workspace.keyed_table(
        "followup_offers", offers.schema, ["customer_id"]
    )
    write_stream_updates(offers, workspace, "followup_offers", output_table.upsert)
    return output_table.read()


def stream_winback_triggers(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Emit a win-back trigger when a customer goes more than 90 days without a repeat purchase.

    The current date is the feed's latest posting date. Every past or future lapse is stored in a schedule
    and becomes a trigger once its trigger date has passed, even if the customer has no new lines. A repeat
    purchase sets ``returned_on``, and a late-arriving line that closes the gap retracts the trigger.
    """
    workspace = Workspace.at(spark, target)
    history_table = get_or_create_history_table(
        workspace,
        "history_days",
        PURCHASE_DAYS_SCHEMA,
        lambda: _select_purchase_days(
            get_cleaned_lines(spark, source, profile)
        ).distinct(),
    )
    key_columns = ["customer_id", "last_purchase"]
    schedule_table = workspace.keyed_table(
        "winback_schedule", TRIGGERS_SCHEMA, key_columns
    )
    triggers_table = workspace.keyed_table(
        "winback_triggers", TRIGGERS_SCHEMA, key_columns
    )
    clock_table = workspace.batch_table("winback_clock", CLOCK_SCHEMA)

    def update_triggers(changes: DataFrame, batch_id: int) -> None:
        is_clock_row = F.col("customer_id").isNull()
        with cached(changes):
            (previous_date,) = (
                clock_table.read_latest(before=batch_id).agg(F.max("today")).first()
            )
            (max_posted_date,) = changes.agg(
                F.max(F.when(is_clock_row, F.array_max("after")))
            ).first()
            today = max(filter(None, [previous_date, max_posted_date]), default=None)
            was_due = _is_due(previous_date)
            is_due = _is_due(today)
            schedule_changes = _diff_trigger_schedule(changes.filter(~is_clock_row))
            schedule_table.upsert(
                schedule_changes.sortWithinPartitions("last_purchase"), batch_id
            )
            newly_due = (
                schedule_table.read(before=batch_id + 1)
                .filter(is_due & ~was_due)
                .withColumn(TOMBSTONE_COLUMN, F.lit(False))
            )
            triggers_table.upsert(
                newly_due.unionByName(schedule_changes.filter(was_due)), batch_id
            )
        clock_table.write(
            create_small_dataframe(spark, [(today,)], CLOCK_SCHEMA), batch_id
        )

    feed = stream_input(spark, source, "invoice_feed")
    # Pass posting dates to the sink under a null customer_id, a sentinel key that no purchase uses.
    posting_days = feed.select(
        F.lit(None).cast(TEXT).alias("customer_id"),
        F.to_date("posted_at").alias("invoice_date"),
    )
    days = (
        history_table.stream_batch(0)
        .unionByName(_select_purchase_days(clean_lines(feed, profile)))
        .unionByName(posting_days)
    )
    write_stream_updates(
        accumulate_day_sets(days, "customer_id", "invoice_date"),
        workspace,
        "winback_triggers",
        update_triggers,
    )
    return triggers_table.read()


def _select_purchase_days(lines: DataFrame) -> DataFrame:
    return filter_dated_lines(lines).select(
        "customer_id", F.to_date("invoice_date").alias("invoice_date")
    )


def _is_due(today: date | None) -> Column:
    """Build a predicate for lapses past their trigger date. It uses a key column to allow predicate pushdown."""
    return (
        F.col("last_purchase") < today - timedelta(LAPSE_DAYS)
        if today
        else F.lit(False)
    )


def _diff_trigger_schedule(customers: DataFrame) -> DataFrame:
    """Return the lapses added or changed between ``before`` and ``after``, plus tombstones for removed ones."""
    lapses = customers.select(
        "customer_id",
        find_lapses(F.col("before")).alias("old"),
        find_lapses(F.col("after")).alias("new"),
    )
    removed = F.filter(
        "old",
        lambda lapse: ~F.array_contains("new.last_purchase", lapse["last_purchase"]),
    )
    changes = F.concat(
        F.transform(
            F.array_except("new", "old"),
            lambda lapse: lapse.withField(TOMBSTONE_COLUMN, F.lit(False)),
        ),
        F.transform(
            removed, lambda lapse: lapse.withField(TOMBSTONE_COLUMN, F.lit(True))
        ),
    )
    return lapses.select("customer_id", F.inline(changes))
