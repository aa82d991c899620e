"""Churn prediction using logistic regression on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.marketing import LAPSE_DAYS
from patronage.operators.metrics import with_recency
from patronage.schemas import DOUBLE, LONG, MONEY, table
from patronage.session import create_small_dataframe

# Light L2 regularisation keeps the coefficients finite when a small training set is perfectly separable.
REG_PARAM = 1e-3

EVALUATION_SCHEMA = table(
    customers=LONG, churned=LONG, mean_squared_error=DOUBLE, area_under_roc=DOUBLE
)


def label_churn(
    invoice_lines: DataFrame, cut_offs: Sequence[date], window_days: int = LAPSE_DAYS
) -> DataFrame:
    """Compute customer RFM metrics from the invoice lines before each ``cut_off`` and add a ``churned`` label.

    A customer has churned if they make no purchase in the ``window_days`` starting on the cut-off date.
    """
    invoice_date = F.col("invoice_date")
    cut_off = F.col("cut_off")

    def value_before_cut_off(column: str) -> Column:
        return F.when(invoice_date < cut_off, F.col(column))

    totals = (
        invoice_lines.filter(invoice_date < max(cut_offs) + timedelta(window_days))
        .withColumn("cut_off", F.explode(F.lit(list(cut_offs))))
        .filter(invoice_date < F.date_add(cut_off, window_days))
        .groupBy("cut_off", "customer_id")
        .agg(
            F.max(value_before_cut_off("invoice_date")).alias("last_purchase"),
            F.count_distinct(value_before_cut_off("invoice_no")).alias("frequency"),
            F.sum(value_before_cut_off("line_revenue"))
            .cast(MONEY)
            .alias("monetary_value"),
            (F.max(invoice_date) < cut_off).alias("churned"),
        )
    )
    return with_recency(totals.filter(F.col("last_purchase").isNotNull()), cut_off)


def fit_churn_model(training_df: DataFrame) -> Column:
    """Train on labelled customers and return the churn probability as a column expression over the RFM metrics.

    If the training data contains only one class, return the smoothed churn rate as a constant.
    """
    num_customers, num_churned = training_df.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if num_churned in (0, num_customers):
        return F.lit((num_churned + 1) / (num_customers + 2))
    features = [
        F.log1p("recency_days"),
        F.log1p("frequency"),
        F.log1p("monetary_value"),
    ]
    examples = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REG_PARAM).fit(examples)
    weighted_terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(weighted_terms, F.lit(model.intercept))))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics scoring ``churn_probability`` against ``churned``.

    ROC AUC is null unless both classes are present.
    """
    scores_df = predictions.select(
        "churn_probability", F.col("churned").cast("double").alias("label")
    )
    mse_expr = F.avg((F.col("churn_probability") - F.col("label")) ** 2)
    num_customers, num_churned, mse = scores_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1), mse_expr
    ).first()
    auc = None
    if 0 < num_churned < num_customers:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="churn_probability", numBins=0
        ).evaluate(scores_df)
    return create_small_dataframe(
        predictions.sparkSession,
        [(num_customers, num_churned, mse, auc)],
        EVALUATION_SCHEMA,
    )
