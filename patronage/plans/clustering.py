"""Jobs that cluster customers and validate the RFM segments against the clusters.

Customers without a dated purchase have null recency and are excluded from clustering.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models import validation
from patronage.models.clusters import ClusterModel
from patronage.models.features import (
    CENTROID_COLUMNS,
    FEATURES,
    squared_distance,
    with_scaled_features,
)
from patronage.operators.cleaning import clean_feed
from patronage.operators.metrics import customer_totals, with_recency
from patronage.plans import stages
from patronage.plans.common import (
    get_customer_metrics,
    get_cleaned_lines,
    get_customer_scores,
)
from patronage.profiles import FEED_SNAPSHOT, MAIN, Profile
from patronage.schemas import INVOICE_TOTALS_SCHEMA
from patronage.scratch import materialize
from patronage.sources.inputs import read_feed_lines, read_input
from patronage.sources.workspace import Target, Workspace

_ASSIGNMENT_COLUMNS = ("customer_id", *FEATURES, "cluster", *CENTROID_COLUMNS)


def rfm_features(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Min-max scale each customer's RFM metrics to [0, 1], inverting recency so that higher is better."""
    return with_scaled_features(
        materialize(get_customer_metrics(spark, source, profile))
    ).select("customer_id", *FEATURES)


def kmeans_clusters(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Assign customers to four k-means clusters, using the best of ten initializations on all customers."""
    metrics_df = materialize(get_customer_metrics(spark, source, profile))
    return ClusterModel.fit(metrics_df).assign(metrics_df).select(*_ASSIGNMENT_COLUMNS)


def kmeans_sweep(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Report clusters, inertia and mean silhouette score for k from 2 to 8, for manual selection of k."""
    return validation.sweep_cluster_counts(rfm_features(spark, source, profile))


def kmeans_validation(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Write the scores, the sweep over k and the segment shares, and profile the four clusters."""
    workspace = Workspace.at(spark, target)
    workspace.store("rfm_scores", get_customer_scores(spark, source, profile), profile)
    return stages.write_cluster_reports(workspace, profile)


def kmeans_from_segments(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Initialize k-means from the segments and run it to convergence to show which customers are reassigned."""
    return validation.cluster_from_segments(
        with_scaled_features(get_customer_scores(spark, source, profile))
    )


def cluster_segment_agreement(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Return the contingency table of segments and k-means clusters, with their adjusted Rand index."""
    scores_df = get_customer_scores(spark, source, profile)
    return validation.compute_segment_agreement(
        ClusterModel.fit(scores_df).assign(scores_df)
    )


def assign_saved_clusters(
    spark: SparkSession,
    source: str,
    target: Target = None,
    profile: Profile = MAIN,
    today: date = FEED_SNAPSHOT,
) -> DataFrame:
    """Fit and save a model on historical data, then use the saved model to assign feed customers to clusters."""
    workspace = Workspace.at(spark, target)
    model = ClusterModel.fit(materialize(get_customer_metrics(spark, source, profile)))
    saved_model = ClusterModel.from_table(
        workspace.folders.replace("cluster_model", model.to_table(spark))
    )
    return saved_model.assign(
        _compute_feed_customer_metrics(spark, source, profile, today)
    ).select(*_ASSIGNMENT_COLUMNS)


def place_recent_customers(
    spark: SparkSession,
    source: str,
    saved_in: str | None = None,
    profile: Profile = MAIN,
    today: date = FEED_SNAPSHOT,
) -> DataFrame:
    """Assign customers with a dated feed line to clusters using a saved model. Nothing is fitted or written.

    Uses the latest valid model in the source's ``cluster_models`` by default. If ``saved_in`` is set,
    loads the model that ``assign_saved_clusters`` wrote to that target. That model has no ID.
    """
    if saved_in is None:
        model = ClusterModel.newest_usable(read_input(spark, source, "cluster_models"))
    elif workspace := Workspace.existing(spark, saved_in):
        model = ClusterModel.from_table(workspace.folders.read("cluster_model"))
    else:
        raise FileNotFoundError(f"No job has stored a model at {saved_in}")
    distance = F.sqrt(squared_distance(list(map(F.col, CENTROID_COLUMNS)))).alias(
        "distance"
    )
    return model.assign(
        _compute_feed_customer_metrics(spark, source, profile, today)
    ).select(
        "customer_id",
        F.lit(model.model_id).cast("long").alias("model_id"),
        *FEATURES,
        "cluster",
        distance,
    )


def segment_inertia(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute each segment's inertia (the k-means objective) in the scaled feature space."""
    return validation.segment_inertia(
        with_scaled_features(get_customer_scores(spark, source, profile))
    )


def customer_silhouette(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Compute each customer's exact silhouette score, which is negative if another segment is closer."""
    return validation.customer_silhouettes(get_customer_scores(spark, source, profile))


def _compute_feed_customer_metrics(
    spark: SparkSession, source: str, profile: Profile, today: date
) -> DataFrame:
    """Compute metrics over the combined history and feed for customers with a dated feed line."""
    feed_df = clean_feed(
        read_feed_lines(spark, source), profile, INVOICE_TOTALS_SCHEMA.names
    )
    lines_df = get_cleaned_lines(spark, source, profile).unionByName(
        feed_df, allowMissingColumns=True
    )
    has_dated_feed_line = F.bool_or(
        F.col("line_id").isNotNull() & F.col("invoice_date").isNotNull()
    )
    return with_recency(
        customer_totals(lines_df, has_dated_feed_line.alias("recent")).filter("recent"),
        today,
    )
