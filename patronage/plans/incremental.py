"""Jobs that incrementally merge new feed lines into stored results without reprocessing the history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import day_start, month_start, week_start
from patronage.operators import cohorts
from patronage.operators.cleaning import clean_feed, filter_dated_lines
from patronage.operators.joins import union_by_name
from patronage.operators.metrics import aggregate_invoice_totals, with_recency
from patronage.operators.scoring import score_customers
from patronage.plans.common import get_cleaned_lines
from patronage.profiles import MAIN, Profile
from patronage.schemas import (
    CLEANED_LINES_SCHEMA,
    DATE,
    INVOICE_TOTALS_SCHEMA,
    LONG,
    MONEY,
    RETENTION_SCHEMA,
    TEXT,
    table,
)
from patronage.scratch import cached, materialize
from patronage.session import create_small_dataframe
from patronage.sources.inputs import read_feed_lines
from patronage.sources.workspace import Target, Workspace


class IncrementalScorer:
    """Updates RFM scores from persisted customer state, in batches of one or more whole weeks of the feed.

    The state holds per-customer totals, invoice keys and merged line ids. The keys deduplicate invoices
    whose lines arrive in different weeks, and the ids ensure that each line is counted once, however late
    it arrives. Applied weeks are committed last, so a failed refresh can safely be retried: the retry
    overwrites any partial output.
    """

    def __init__(self, workspace: Workspace, profile: Profile = MAIN):
        self.workspace = workspace
        self.profile = profile
        self._invoices = workspace.bucketed_keys(
            "weekly_invoices", table(customer_id=TEXT, invoice_no=TEXT)
        )
        self._lines = workspace.bucketed_keys("weekly_lines", table(line_id=LONG))
        self._weeks = workspace.batch_table("weeks_applied", table(week=DATE))

    def is_started(self) -> bool:
        """Return whether the state has been initialized from the history."""
        return self._weeks.next_batch() > 0

    def pending_weeks(self, feed: DataFrame) -> list[date]:
        """Return the sorted start dates (Mondays) of weeks with unmerged lines, including previously applied weeks."""
        line_weeks = feed.select("line_id", week_start("posted_at").alias("week"))
        weeks = (
            self._lines.unseen(line_weeks, self._weeks.next_batch())
            .select("week")
            .distinct()
        )
        return sorted(row["week"] for row in weeks.collect())

    def start(self, history: DataFrame) -> None:
        """Initialize the state from the cleaned history and store each customer's initial segment."""
        scores = score_customers(
            with_recency(self._merge(history, 0), self.profile.snapshot), self.profile
        )
        initial_segments = scores.select(
            "customer_id", F.col("segment").alias("previous_segment")
        )
        self.workspace.folders.replace("opening_segments", initial_segments)
        self._record([], 0)

    def refresh(self, feed: DataFrame, week_starts: Sequence[date]) -> None:
        """Merge the lines posted in the given weeks and rescore. Lines already merged are skipped."""
        weeks = sorted(week_starts)
        if not weeks:
            return
        batch = self._weeks.next_batch()
        posted_at = F.col("posted_at")
        # The range filter enables Parquet predicate pushdown, skipping the rest of the feed.
        in_range = (posted_at >= day_start(weeks[0])) & (
            posted_at < day_start(weeks[-1] + timedelta(7))
        )
        batch_lines = feed.filter(in_range & week_start(posted_at).isin(weeks))
        new_ids = self._lines.add(batch_lines.select("line_id").distinct(), batch)
        self._merge(
            clean_feed(batch_lines, self.profile, INVOICE_TOTALS_SCHEMA.names).join(
                new_ids, "line_id"
            ),
            batch,
        )
        self.rescore(batch)
        self._record(weeks, batch)

    def rescore(self, batch: int | None = None) -> None:
        """Overwrite the scores using the totals at ``batch`` (default: latest), as of the day after their last purchase."""
        totals = self.workspace.folders.read(
            _get_totals_table_name(
                self._weeks.next_batch() - 1 if batch is None else batch
            )
        )
        snapshot = totals.agg(F.date_add(F.max("last_purchase"), 1)).scalar()
        metrics = with_recency(totals, snapshot)
        self.workspace.store(
            "rfm_scores", score_customers(metrics, self.profile), self.profile
        )

    def scores(self) -> DataFrame:
        """Return the stored scores with each customer's initial segment, which is null for new customers."""
        initial_segments = self.workspace.folders.read("opening_segments")
        return self.workspace.tables.read("rfm_scores").join(
            initial_segments, "customer_id", "left"
        )

    def _merge(self, lines: DataFrame, batch: int) -> DataFrame:
        """Merge the lines into the previous batch's customer totals, then store and return the result."""
        with cached(aggregate_invoice_totals(lines)) as invoices:
            new_invoices = self._invoices.add(
                invoices.filter(F.col("invoice_no").isNotNull()), batch
            )
            partial_totals = [
                invoices.withColumnsRenamed(
                    {"invoice_date": "last_purchase", "line_revenue": "monetary_value"}
                ),
                new_invoices.withColumn("frequency", F.lit(1)),
            ]
            if batch:
                partial_totals.append(
                    self.workspace.folders.read(_get_totals_table_name(batch - 1))
                )
            aggregations = (
                F.to_date(F.max("last_purchase")).alias("last_purchase"),
                F.coalesce(F.sum("frequency"), F.lit(0)).alias("frequency"),
                F.sum("monetary_value").cast(MONEY).alias("monetary_value"),
            )
            totals = (
                union_by_name(partial_totals).groupBy("customer_id").agg(*aggregations)
            )
            return self.workspace.folders.replace(_get_totals_table_name(batch), totals)

    def _record(self, weeks: Sequence[date], batch: int) -> None:
        self._weeks.write(
            create_small_dataframe(
                self.workspace.spark, [(week,) for week in weeks], self._weeks.schema
            ),
            batch,
        )


def weekly_rfm_refresh(
    spark: SparkSession,
    source: str,
    target: Target = None,
    profile: Profile = MAIN,
    refreshes: int = 2,
    until: date | None = None,
) -> DataFrame:
    """Incrementally update the target's scores from the feed, reading the history only on the first run.

    Pending weeks are split into ``refreshes`` batches, and scores are recomputed after each. The whole
    feed is applied unless ``until`` is set, which limits it to the weeks that end before that date.
    Returns the scores with each customer's initial segment.
    """
    scorer = IncrementalScorer(Workspace.at(spark, target), profile)
    if not scorer.is_started():
        scorer.start(get_cleaned_lines(spark, source, profile))
    feed = read_feed_lines(spark, source)
    weeks = [
        week
        for week in scorer.pending_weeks(feed)
        if until is None or week + timedelta(7) <= until
    ]
    for step in range(refreshes):
        scorer.refresh(
            feed,
            weeks[
                step * len(weeks) // refreshes : (step + 1) * len(weeks) // refreshes
            ],
        )
    if not weeks:
        scorer.rescore()
    return scorer.scores()


def late_line_backfill(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Backfill late-arriving feed lines dated in the closed period and update its retention table.

    Only customers with late lines are recomputed; a customer may move to an earlier cohort along with all
    their active months. Lines already merged are skipped. The updated cells overwrite the stored retention
    table unless it matches the retention stream's output, which already accounts for late lines.

    Returns every cell with its original and updated counts, updated retention and number of late lines.
    """
    workspace = Workspace.at(spark, target)
    lines_table = workspace.batch_table(
        "closed_transactions", table(CLEANED_LINES_SCHEMA, line_id=LONG)
    )
    retention_table = workspace.batch_table("closed_retention", RETENTION_SCHEMA)
    if retention_table.next_batch() == 0:
        history = lines_table.write(
            get_cleaned_lines(spark, source, profile).withColumn(
                "line_id", F.lit(None).cast(LONG)
            ),
            0,
        )
        retention_table.write(cohorts.compute_retention(history, profile), 0)

    batch = retention_table.next_batch()
    late_lines = clean_feed(
        read_feed_lines(spark, source).filter(
            F.col("invoice_date") < day_start(profile.snapshot)
        ),
        profile,
    )
    lines_table.write(
        late_lines.join(
            lines_table.read_batches(range(1, batch)), "line_id", "left_anti"
        ),
        batch,
    )

    affected_customers = materialize(
        _get_late_customer_months(
            lines_table.read_batches([0]), lines_table.read_batches(range(1, batch + 1))
        )
    )
    before = retention_table.read_batches([0])
    after = retention_table.write(
        cohorts.apply_cell_deltas(
            before, cohorts.compute_cell_deltas(affected_customers), profile
        ),
        batch,
    )
    if not _matches_streamed_retention(workspace):
        workspace.store("cohort_retention", after, profile)
    return _build_backfill_report(before, after, affected_customers)


def _matches_streamed_retention(workspace: Workspace) -> bool:
    stream_table = workspace.batch_table("cohort_retention", RETENTION_SCHEMA)
    if not (stream_table.last() and workspace.tables.has("cohort_retention")):
        return False
    # Safe to collect: each table has at most one row per pair of months.
    return set(stream_table.read_latest().collect()) == set(
        workspace.stored("cohort_retention").collect()
    )


def _get_totals_table_name(batch: int) -> str:
    """Alternate between two table names so that a refresh never overwrites the totals it reads."""
    return ("weekly_totals_even", "weekly_totals_odd")[batch % 2]


def _get_late_customer_months(history: DataFrame, late_lines: DataFrame) -> DataFrame:
    """Return each affected customer's active months ``before`` and ``after`` the backfill, and monthly late line counts."""
    month = month_start("invoice_date").alias("month")
    late_counts = late_lines.groupBy("customer_id", month).agg(
        F.count("*").alias("lines")
    )
    history_months = (
        filter_dated_lines(history)
        .select("customer_id", month)
        .distinct()
        .join(late_counts, "customer_id", "left_semi")
    )
    is_late = F.col("lines").isNotNull()
    return (
        late_counts.unionByName(history_months, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.collect_set(F.when(~is_late, F.col("month"))).alias("before"),
            F.collect_set("month").alias("after"),
            F.collect_list(F.when(is_late, F.struct("month", "lines"))).alias("late"),
        )
    )


def _build_backfill_report(
    before: DataFrame, after: DataFrame, affected_customers: DataFrame
) -> DataFrame:
    late_counts = affected_customers.select(
        F.array_min("after").alias("cohort"), F.inline("late")
    )
    report_parts = [
        before.select(
            *cohorts.CELL_KEYS, F.col("customer_count").alias("count_before")
        ),
        after.withColumnRenamed("customer_count", "count_after"),
        late_counts.select(
            *cohorts.cell_key_columns("cohort", "month"),
            F.col("lines").alias("late_lines")
        ),
    ]

    def sum_or_zero(column_name: str) -> Column:
        return F.coalesce(F.sum(column_name), F.lit(0)).alias(column_name)

    retention_pct = F.max("retention_pct").alias("retention_pct")
    grouped_cells = union_by_name(report_parts).groupBy(*cohorts.CELL_KEYS)
    return grouped_cells.agg(
        sum_or_zero("count_before"),
        sum_or_zero("count_after"),
        retention_pct,
        sum_or_zero("late_lines"),
    )
