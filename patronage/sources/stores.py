"""Storage backends for named tables that jobs fully overwrite."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.schemas import STORED_TABLES
from patronage.session import create_small_dataframe
from patronage.sources.files import SUCCESS_MARKER, exists, write_with_success_marker


class TableStore(Protocol):
    """The storage interface that jobs depend on."""

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored table."""

    def read(self, name: str) -> DataFrame:
        """Read the table."""

    def has(self, name: str) -> bool:
        """Return whether the table exists."""


class FolderStore:
    """A table store with one Parquet directory per table under a common root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._schemas: dict[str, StructType] = {}

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored table."""
        write_with_success_marker(rows, f"{self.root}/{name}")
        self._schemas[name] = rows.schema
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read the table, using the cached schema if this instance wrote it and inferring it otherwise."""
        if not self.has(name):
            raise FileNotFoundError(
                f"The table {name} under {self.root} is missing or was not written to its end"
            )
        reader = (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )
        return reader.parquet(f"{self.root}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the table has a success marker."""
        return exists(self.spark, f"{self.root}/{name}/{SUCCESS_MARKER}")

    def written(self) -> list[str]:
        """Return the sorted names of the tables written by this instance."""
        return sorted(self._schemas)


class CatalogStore:
    """Typed tables in a namespace of the session's catalog, queryable with ``spark.sql``.

    They are external tables under ``location``, so a later session can recover them even if its
    catalog starts out empty.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = ".".join(map(_quote_identifier, namespace.split(".")))
        self.location = location
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {quote_sql_string(location)}"
        )

    def recreate(self) -> None:
        """Drop the four stored tables if they exist, and recreate them empty."""
        for name, (schema, _) in STORED_TABLES.items():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            if self.read(name).inputFiles():
                self.replace(name, create_small_dataframe(self.spark, [], schema))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table's rows, preserving its definition, and return the stored table."""
        rows.select(*self.read(name).columns).write.insertInto(
            self.qualified(name), overwrite=True
        )
        return self.spark.table(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read the table, first registering it in the catalog if needed."""
        schema, comment = STORED_TABLES[name]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema.toDDL()}) USING parquet "
            f"COMMENT {quote_sql_string(comment)} LOCATION {quote_sql_string(f'{self.location}/{name}')}"
        )
        return self.spark.table(self.qualified(name))

    def has(self, name: str) -> bool:
        """Return whether the table is in the catalog or its directory exists from an earlier session."""
        return self.spark.catalog.tableExists(self.qualified(name)) or exists(
            self.spark, f"{self.location}/{name}"
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, namespace-qualified table name."""
        return f"{self.namespace}.{_quote_identifier(name)}"


def describe_table(store: TableStore, name: str) -> DataFrame:
    """Return one row per column of a stored table, with the table's row count."""
    df = store.read(name)
    column_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(column).alias("column_name"),
            F.lit(data_type).alias("data_type"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    count_df = df.agg(F.count("*").alias("row_count"))
    return count_df.select(
        F.lit(name).alias("table_name"), F.inline(F.array(*column_structs)), "row_count"
    )


def confirm_row_count(name: str, stored_df: DataFrame, expected_count: int) -> int:
    """Return the stored table's row count, raising if it differs from ``expected_count``."""
    actual_count = stored_df.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{name} holds {actual_count} rows after {expected_count} were written"
        )
    return actual_count


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
