"""Readers for input tables at ``<source>/<name>.parquet``, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from patronage.schemas import INPUT_SCHEMAS
from patronage.sources.files import exists, escape_glob

# Maximum number of files per micro-batch; the rest are deferred to later micro-batches.
FILES_PER_BATCH_SETTING = "spark.patronage.stream.filesPerBatch"
DEFAULT_FILES_PER_BATCH = "1000"


def get_input_path(source: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(source).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        _resolve_input_glob(spark, source, name)
    )


def read_feed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the full point-of-sale invoice feed, including redelivered lines."""
    return read_input(spark, source, "invoice_feed")


def stream_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Stream the existing and newly arriving files of an input table."""
    # File streams require a directory or glob; the character class turns a single file's path into a glob.
    pattern = _resolve_input_glob(spark, source, name).removesuffix("t") + "[t]"
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**get_stream_options(spark))
        .parquet(pattern)
    )


def get_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return the reader options shared by all file streams."""
    return {
        "maxFilesPerTrigger": spark.conf.get(
            FILES_PER_BATCH_SETTING, DEFAULT_FILES_PER_BATCH
        ),
        # By default Spark skips files last modified more than a week before the newest one it has seen.
        "maxFileAge": "36500d",
    }


def _resolve_input_glob(spark: SparkSession, source: str, name: str) -> str:
    path = get_input_path(source, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"The input table {name} is missing: nothing at {path}")
    return escape_glob(path)
