"""Parse spreadsheet cell text into typed values. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from patronage.schemas import TIMESTAMP_NTZ

WHITESPACE = " \t\n\r\x0b\x0c"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2})?)?\z"


def trim_whitespace(cell: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(cell, F.lit(WHITESPACE))


def extract_numeric_string(cell: Column) -> Column:
    """Return the trimmed cell if it is digits with an optional sign, decimal point and exponent, otherwise null."""
    trimmed = trim_whitespace(cell)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed)


def to_decimal(numeric_string: Column, decimal_type: DecimalType) -> Column:
    """Cast the output of :func:`extract_numeric_string` to ``decimal_type``.

    Rounds half away from zero and returns null on overflow.
    """
    # Check the magnitude as a double first, because casting "1e-999999999" directly to decimal would hang.
    magnitude = F.abs(numeric_string.try_cast("double"))
    return F.when(
        magnitude < 10.0 ** -(decimal_type.scale + 1), F.lit(0).cast(decimal_type)
    ).when(
        magnitude < 10.0 ** (decimal_type.precision + 1),
        numeric_string.try_cast(decimal_type),
    )


def parse_timestamp(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm`` or ``HH:mm:ss``. Invalid dates and times return null."""
    trimmed = trim_whitespace(cell)
    return F.when(trimmed.rlike(TIMESTAMP_PATTERN), trimmed.try_cast(TIMESTAMP_NTZ))


def serial_to_timestamp(cell: Column, epoch: Column) -> Column:
    """Convert a serial date (days since ``epoch``) to a timestamp, rounded to the nearest second."""
    seconds = F.round(
        to_decimal(extract_numeric_string(cell), DecimalType(31, 24)) * 86_400
    ).cast("long")
    return F.timestamp_add("SECOND", seconds, epoch.cast(TIMESTAMP_NTZ))


def normalise_customer_id(cell: Column) -> Column:
    """Remove float conversion artefacts from an id: strip a trailing ``.0`` and replace ``nan`` with null."""
    return F.nullif(F.regexp_replace(trim_whitespace(cell), r"\.0\z", ""), F.lit("nan"))
