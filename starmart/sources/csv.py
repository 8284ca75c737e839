"""Headed CSV with a declared schema.

Only empty fields mean NULL.  Text keeps its leading and trailing spaces in both directions,
timestamps are ISO-8601 with offset, and a field that does not parse as its declared type
fails the read instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Fields may hold line breaks, so one task reads a file as a whole; no file has more rows than this.
ROWS_PER_FILE = 250_000

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headed CSV files under ``path``.

    With ``schema`` the read is strict (``FAILFAST``): a malformed field raises.  Without it,
    types are inferred from the data.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV under ``path``, replacing earlier output; returns ``path``.

    NULL is written as an empty unquoted field, an empty string as ``""``.
    """
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )
    return path
