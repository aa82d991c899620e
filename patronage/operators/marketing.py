"""Marketing outputs: campaign audiences, CRM segment tags, and win-back and follow-up dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import day_start
from patronage.operators.joins import join_lookup_table

# Days without a purchase after which a customer is considered lapsed.
LAPSE_DAYS = 90

# Start and end of the follow-up offer window, in days after a customer's first purchase.
OFFER_WINDOW_DAYS = (7, 14)


def build_campaign_audiences(contacts_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Assign a campaign to each opted-in contact of a scored customer, based on segment and recency."""
    segment = F.col("segment")
    campaign = (
        F.when(segment == "Champions", "vip")
        .when(segment == "Loyal", "upsell")
        .when(segment == "Dormant", "low_cost_email")
        .when(F.col("recency_days") >= LAPSE_DAYS, "win_back")
        .otherwise("wait")
    )
    opted_in_df = contacts_df.filter("opted_in").select("contact_id", "customer_id")
    return join_lookup_table(
        opted_in_df,
        scores_df.select("customer_id", "segment", "recency_days"),
        ["customer_id"],
    ).select(
        "contact_id",
        "customer_id",
        "segment",
        "recency_days",
        campaign.alias("campaign"),
        (segment != "Dormant").alias("paid_ads"),
    )


def compute_crm_tag_changes(
    contacts_df: DataFrame, scores_df: DataFrame, merge_date: date
) -> DataFrame:
    """Return the contact rows to upsert when merging customer segments into ``crm_tag``.

    ``outcome`` records the result of the latest merge: ``unmatched``, ``unchanged``, ``updated`` or
    ``inserted``. Rows whose values and outcome both stay the same are omitted.
    """
    segments_df = scores_df.select("customer_id", "segment")
    segment = F.col("segment")
    merge_outcome = (
        F.when(segment.isNull(), "unmatched")
        .when(F.col("crm_tag") == segment, "unchanged")
        .otherwise("updated")
    )
    is_updated = F.col("verdict") == "updated"
    updates_df = (
        join_lookup_table(contacts_df, segments_df, ["customer_id"], "left")
        .withColumn("verdict", merge_outcome)
        .filter(is_updated | (F.col("verdict") != F.col("outcome")))
        .select(
            "contact_id",
            "customer_id",
            "opted_in",
            F.coalesce(segment, "crm_tag").alias("crm_tag"),
            F.when(is_updated, day_start(merge_date))
            .otherwise(F.col("updated_at"))
            .alias("updated_at"),
            F.col("verdict").alias("outcome"),
        )
    )
    inserts_df = segments_df.join(
        contacts_df.select("customer_id").distinct(), "customer_id", "left_anti"
    ).select(
        "customer_id",
        segment.alias("crm_tag"),
        day_start(merge_date).alias("updated_at"),
        F.lit("inserted").alias("outcome"),
    )
    return updates_df.unionByName(inserts_df, allowMissingColumns=True)


def find_lapses(purchase_dates: Column) -> Column:
    """Find the dates in a sorted array that are not followed by another purchase within ``LAPSE_DAYS``.

    Each lapse is a struct of ``last_purchase``, ``trigger_date`` and ``returned_on`` (null with no later purchase).
    """
    gaps = F.transform(
        purchase_dates,
        lambda purchase_date, index: F.struct(
            purchase_date.alias("last_purchase"),
            F.date_add(purchase_date, LAPSE_DAYS).alias("trigger_date"),
            F.get(purchase_dates, index + 1).alias("returned_on"),
        ),
    )
    return F.filter(
        gaps,
        lambda gap: gap["returned_on"].isNull()
        | (gap["returned_on"] > gap["trigger_date"]),
    )


def build_followup_offer_columns(purchase_dates: Column) -> list[Column]:
    """Build columns for the first two purchases and the offer window from a sorted array of dates.

    The offer window is null if the customer purchased again before it starts.
    """
    first_purchase = F.get(purchase_dates, 0)
    second_purchase = F.get(purchase_dates, 1)
    offer_start, offer_end = (
        F.date_add(first_purchase, offset) for offset in OFFER_WINDOW_DAYS
    )
    is_eligible = second_purchase.isNull() | (second_purchase >= offer_start)
    return [
        first_purchase.alias("first_purchase"),
        second_purchase.alias("second_purchase"),
        F.when(is_eligible, offer_start).alias("offer_from"),
        F.when(is_eligible, offer_end).alias("offer_until"),
    ]
