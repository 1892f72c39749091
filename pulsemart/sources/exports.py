"""CSV and JSON readers and writers that round-trip values losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemart.functions.json_text import serialize_json

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable and are read by a single task, so limit the file size.
_CSV_RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write rows to a new folder as RFC 4180 CSV with a header. Null is an empty field; an empty string is ``""``."""
    ntz_casts = {
        name: F.col(name).cast("string")
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    rows.withColumns(ntz_casts).write.options(
        **_CSV_DIALECT, maxRecordsPerFile=_CSV_RECORDS_PER_FILE
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing on files that do not match the schema."""
    # Spark parses every field equal to nullValue as null. With a sentinel that cannot occur in the data,
    # only unquoted empty fields become null, and quoted empty strings are preserved.
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT, nullValue=uuid.uuid4().hex
    )
    return reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        folder
    )


def write_json(rows: DataFrame, folder: str, indented: bool = False) -> None:
    """Write rows to a new folder as UTF-8 JSON: one object per line, or indented with a blank line after each."""
    rows.select(serialize_json(F.struct("*"), indented)).write.text(
        folder, lineSep=_get_document_separator(indented)
    )


def read_json(
    spark: SparkSession, folder: str, schema: StructType | str, indented: bool = False
) -> DataFrame:
    """Read the output of ``write_json``, failing on objects that do not match the schema."""
    separator_options = (
        {"lineSep": _get_document_separator(indented), "encoding": "UTF-8"}
        if indented
        else {}
    )
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **separator_options)
        .json(folder)
    )


def _get_document_separator(indented: bool) -> str:
    return "\n\n" if indented else "\n"
