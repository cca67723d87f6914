"""Delimited-text export of the clickstream for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.events import parse_flag
from clickweave.operators.clickstream import with_transition
from clickweave.sources.schemas import CLICKSTREAM

# One spelling for each case the round trip must keep apart: an unquoted
# empty field is NULL, a quoted empty field is ''.  Quotes inside values
# are doubled, values may span lines, and blanks at either end are kept.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_NULL_MARKER = "\u0001\u0002null\u0002\u0001"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header-bearing CSV folder, one file per partition in order."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema=CLICKSTREAM) -> DataFrame:
    """Read an exported folder back with a declared schema."""
    opts = dict(_CSV_OPTIONS)
    # The reader turns an unquoted empty field into its null marker and a
    # quoted one into its empty marker; the two must differ for NULL and ''
    # to stay apart, so the null marker is a control-character string.
    opts["nullValue"] = _READ_NULL_MARKER
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).csv(path)


#: Columns of an event export that was flattened to text: the clickstream without site, with the login flag as it was sent.
FLAT_EXPORT = (
    "date DATE, user_pseudo_id STRING, session_id STRING, event_timestamp BIGINT, event_name STRING, event_next STRING, "
    "region STRING, num_items BIGINT, revenue DOUBLE, page_title STRING, logged_in STRING"
)


def read_flattened_export(spark: SparkSession, path: str) -> DataFrame:
    """Load a flattened event export from comma-separated text into typed clickstream rows.

    The files have a header and the columns of ``FLAT_EXPORT``.  Quotes inside values are doubled, and values may hold
    commas, line breaks and blanks at either end, all of which arrive unchanged.  An empty field is NULL, quoted or not.
    Rows without a visitor are dropped.  A file with line breaks in its values is read by one task, so exports should have
    many files.
    """
    options = _CSV_OPTIONS | {"emptyValue": "", "lineSep": "\n", "mode": "FAILFAST"}
    rows = spark.read.schema(FLAT_EXPORT).options(**options).csv(path)
    texts = {f.name: F.nullif(f.name, F.lit("")) for f in rows.schema if f.dataType.typeName() == "string"}
    known = rows.withColumns(texts).where(F.col("user_pseudo_id").isNotNull())
    return with_transition(known.withColumn("logged_in", parse_flag("logged_in")))
