"""CSV exports for dashboards and marketing tools."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.session import observe_row_count

# Standard CSV for downstream tools. By default Spark escapes quotes with a backslash and trims whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An unquoted empty field is always null. Setting a different null marker preserves "" as an empty string.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\0"}


class CsvExports:
    """One directory of CSV files per export under a common root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def replace(
        self,
        name: str,
        rows: DataFrame,
        order: Sequence[Column | str],
        split_by: str | None = None,
    ) -> int:
        """Overwrite an export and return its row count. Rows are globally sorted when read in file name order.

        With ``split_by``, the output is partitioned by that column. A large partition is still
        written by multiple tasks.
        """
        partition_columns = [split_by] if split_by else []
        sorted_df, get_row_count = observe_row_count(
            rows.orderBy(*partition_columns, *order)
        )
        writer = sorted_df.write.options(**CSV_OPTIONS, partitionOverwriteMode="static")
        writer.partitionBy(partition_columns).mode("overwrite").csv(self.path(name))
        return get_row_count()

    def read_text(self, name: str) -> DataFrame:
        """Read an export as string columns named by its header."""
        return self.spark.read.options(**READ_OPTIONS).csv(self.path(name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read an export with the given schema, failing on a header mismatch or malformed row."""
        reader = self.spark.read.options(
            **READ_OPTIONS, enforceSchema="false", mode="FAILFAST"
        )
        return reader.schema(schema).csv(self.path(name))

    def receipt(self, name: str, control_column: str) -> DataFrame:
        """Return a one-row summary for reconciling the export: header, row count and control total."""
        df = self.read_text(name)
        control_total = F.coalesce(
            F.sum(F.col(control_column).cast("decimal(22,2)")), F.lit(0)
        )
        return df.agg(
            F.lit(name).alias("export_name"),
            F.lit(",".join(df.columns)).alias("header"),
            F.count("*").alias("row_count"),
            control_total.cast("decimal(22,2)").alias("control_total"),
        )

    def path(self, name: str) -> str:
        """Return the export's directory."""
        return f"{self.root}/{name}"
