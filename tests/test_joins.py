import pytest
from pyspark.sql import functions as F

from patronage.operators.joins import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    join_lookup_table,
)
from tests.support import NO_BROADCAST_SETTINGS, assert_rows_equal, settings


@pytest.fixture
def skewed(spark):
    """Return skewed facts (1/3 identical rows, 1/3 null join keys) and a lookup table missing some keys."""
    id_col = F.col("id")
    join_key = F.when(id_col % 3 == 0, 7).when(id_col % 3 == 1, id_col % 1000)
    facts_df = spark.range(0, 60_000, 1, 40).select(
        join_key.alias("key"), F.when(id_col % 3 > 0, id_col).alias("detail")
    )
    return facts_df, spark.range(900).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "broadcast_rows",
    ["1", "100", "900"],
    ids=["some keys split", "all split", "broadcast"],
)
def test_lookup_join_matches_standard_join(spark, skewed, how, broadcast_rows):
    facts_df, lookup_df = skewed
    with settings(
        spark,
        {
            **NO_BROADCAST_SETTINGS,
            BROADCAST_ROWS_SETTING: broadcast_rows,
            HOT_KEY_ROWS_SETTING: "500",
        },
    ):
        assert_rows_equal(
            join_lookup_table(facts_df, lookup_df, ["key"], how),
            facts_df.join(lookup_df, "key", how),
        )


def test_hot_and_null_keys_do_not_skew_partitions(spark, skewed):
    with settings(
        spark,
        {
            **NO_BROADCAST_SETTINGS,
            HOT_KEY_ROWS_SETTING: "500",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        partition_stats_df = (
            join_lookup_table(*skewed, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("value"))
        )
        assert max(row[1] for row in partition_stats_df.collect()) < 6000
