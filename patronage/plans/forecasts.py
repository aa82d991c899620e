"""Jobs that forecast repeat purchases, customer lifetime value and churn."""

from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models import churn, repeat_buying
from patronage.operators.marketing import LAPSE_DAYS
from patronage.plans import stages
from patronage.plans.common import get_cleaned_lines
from patronage.profiles import MAIN, Profile
from patronage.scratch import materialize
from patronage.session import create_small_dataframe
from patronage.sources.workspace import Target, Workspace


def purchase_model_fit(
    spark: SparkSession, source: str, profile: Profile = MAIN
) -> DataFrame:
    """Fit the BG/NBD repeat-purchase model to all customers by maximum likelihood and return the fit as one row."""
    histories = repeat_buying.build_purchase_histories(
        get_cleaned_lines(spark, source, profile), profile.snapshot
    )
    return create_small_dataframe(
        spark, [astuple(repeat_buying.fit(histories))], repeat_buying.FIT_SCHEMA
    )


def lifetime_value_forecast(
    spark: SparkSession, source: str, profile: Profile = MAIN, horizon_days: int = 365
) -> DataFrame:
    """Estimate each customer's probability of being active, and their purchases and revenue over the horizon."""
    histories = materialize(
        repeat_buying.build_purchase_histories(
            get_cleaned_lines(spark, source, profile), profile.snapshot
        )
    )
    return repeat_buying.forecast(histories, repeat_buying.fit(histories), horizon_days)


def churn_prediction(
    spark: SparkSession, source: str, target: Target = None, profile: Profile = MAIN
) -> DataFrame:
    """Train a churn model on one 90-day period and predict the next, which ends at the snapshot date.

    No test-period data leaks into training, so the ``churn_evaluation`` report is out-of-sample.
    Returns each customer's metrics at the start of the test period, churn label and predicted probability.
    """
    test_cutoff = profile.snapshot - timedelta(LAPSE_DAYS)
    train_cutoff = test_cutoff - timedelta(LAPSE_DAYS)
    labeled_df = materialize(
        churn.label_churn(
            get_cleaned_lines(spark, source, profile), [train_cutoff, test_cutoff]
        )
    )
    probability = churn.fit_churn_model(
        labeled_df.filter(F.col("cut_off") == train_cutoff)
    )
    test_df = labeled_df.filter(F.col("cut_off") == test_cutoff).drop("cut_off")
    predictions = test_df.withColumn("churn_probability", probability)
    stages.report(
        Workspace.at(spark, target), {"churn_evaluation": churn.evaluate(predictions)}
    )
    return predictions
