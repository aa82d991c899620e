"""A table store backed by a relational database over JDBC."""

import logging
from bisect import bisect_right
from collections.abc import Mapping
from itertools import accumulate, pairwise

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.schemas import DATE, STORED_TABLES, TIMESTAMP_NTZ
from patronage.scratch import is_local_mode, materialize

log = logging.getLogger(__name__)

# Every session setting under this prefix becomes a JDBC option: url, user, password and so on.
JDBC_SETTINGS_PREFIX = "spark.patronage.jdbc."

# In-memory database in the driver JVM. It needs no server and is not visible to other processes.
EMBEDDED_URL = "jdbc:derby:memory:patronage;create=true"

DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    # Maximum number of concurrent connections.
    "numPartitions": "8",
    "preferTimestampNTZ": "true",
    "truncate": "true",
    # Many databases ignore case or trailing spaces in string comparisons, but the cleaning rules must not.
    "pushDownPredicate": "false",
}

MAX_WRITE_ATTEMPTS = 3

# Range partition column for parallel reads of each potentially large table.
PARTITION_COLUMNS = {
    "raw_transactions": "invoice_date",
    "cleaned_transactions": "invoice_date",
    "rfm_scores": "recency_days",
}


class DatabaseStore:
    """A table store for any database that Spark has a JDBC connector for."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str] | None = None):
        """``options`` are JDBC options, which override the ``spark.patronage.jdbc.*`` settings."""
        session_options = {
            key.removeprefix(JDBC_SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_SETTINGS_PREFIX)
        }
        self.spark = spark
        self.options = {**DEFAULT_OPTIONS, **session_options, **(options or {})}
        self.url = self.options.pop("url", None) or _get_embedded_url(spark)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Truncate and reload the table, creating it if missing and otherwise preserving its definition.

        The input is materialized before truncation, and the row count is verified after the write. A task that
        loses its executor just after committing inserts duplicates, in which case the whole write is retried.
        """
        rows = materialize(rows)
        expected_count = rows.count()
        for _ in range(MAX_WRITE_ATTEMPTS):
            rows.write.jdbc(self.url, name, "overwrite", self.options)
            (actual_count,) = self.query(
                f"SELECT COUNT(*) AS stored_rows FROM {name}"
            ).first()
            log.info(
                "The database table %s holds %d of %d rows",
                name,
                actual_count,
                expected_count,
            )
            if actual_count == expected_count:
                return self.read(name)
        raise RuntimeError(
            f"{name} holds {actual_count} rows after {expected_count} were written"
        )

    def read(self, name: str) -> DataFrame:
        """Read the table and cast it to its declared schema."""
        df = self.spark.read.jdbc(
            self.url, name, predicates=self._ranges(name), properties=self.options
        )
        schema, _ = STORED_TABLES[name]
        return df.select(
            *[
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in schema
            ]
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists. Database errors other than a missing table are re-raised."""
        try:
            self.spark.read.jdbc(self.url, name, properties=self.options)
        except Py4JJavaError as error:
            cause = error.java_exception
            while cause and not is_instance_of(
                self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
            ):
                cause = cause.getCause()
            if not (cause and self._dialect().isObjectNotFoundException(cause)):
                raise
            return False
        return True

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, url=self.url, query=sql)
            .load()
        )

    def column(self, table: str, name: str) -> str:
        """Return the column's quoted SQL identifier, using the database's casing."""
        db_columns = self.spark.read.jdbc(
            self.url, table, properties=self.options
        ).columns
        resolved_name = next(column for column in db_columns if column.lower() == name)
        return self._dialect().quoteIdentifier(resolved_name)

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _ranges(self, name: str) -> list[str] | None:
        """Build range predicates for roughly equal JDBC partitions from the table's daily row counts."""
        num_partitions = int(self.options["numPartitions"])
        if name not in PARTITION_COLUMNS or num_partitions < 2:
            return None
        column = self.column(name, PARTITION_COLUMNS[name])
        data_type = STORED_TABLES[name][0][PARTITION_COLUMNS[name]].dataType
        day_expr = f"CAST({column} AS DATE)" if data_type == TIMESTAMP_NTZ else column
        counts_df = self.query(
            f"SELECT {day_expr} AS split_day, COUNT(*) AS day_rows FROM {name} GROUP BY {day_expr}"
        )
        daily_counts = sorted(counts_df.dropna().collect())
        if len(daily_counts) < 2:
            return None
        cumulative_counts = list(accumulate(row_count for _, row_count in daily_counts))
        bounds = sorted(
            {
                daily_counts[
                    bisect_right(
                        cumulative_counts, cumulative_counts[-1] * i // num_partitions
                    )
                ][0]
                for i in range(1, num_partitions)
            }
        )
        sql_bounds = [
            {TIMESTAMP_NTZ: "'{} 00:00:00'", DATE: "'{}'"}
            .get(data_type, "{}")
            .format(bound)
            for bound in bounds
        ]
        inner_predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(sql_bounds)
        ]
        return [
            f"{column} IS NULL OR {column} < {sql_bounds[0]}",
            *inner_predicates,
            f"{column} >= {sql_bounds[-1]}",
        ]


def _get_embedded_url(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_SETTINGS_PREFIX}url: executors cannot reach the embedded database, "
            "which lives inside the application's own process."
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return EMBEDDED_URL
