from pyspark.sql import functions as F

from patronage.operators.profiling import find_duplicate_lines
from tests.support import to_pandas


def test_duplicate_detection_keeps_partition_size_bounded(spark):
    pair_id = F.floor(F.col("id") / 2)
    columns = pair_id.cast("string").alias("invoice_no"), pair_id.cast(
        "decimal(12,2)"
    ).alias("line_revenue")
    duplicates_df = find_duplicate_lines(
        spark.range(40_000).select(*columns), lines_per_task=1000
    )
    actual = to_pandas(duplicates_df.withColumn("task", F.spark_partition_id()))
    assert len(actual) == 20_000 and set(actual["copies"]) == {2}
    assert actual["extra_revenue"].equals(actual["line_revenue"])
    assert actual.groupby("task")["copies"].sum().max() < 1500
