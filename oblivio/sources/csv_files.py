"""CSV file scans.

Every scan reads all fields as text and converts them afterwards (``typed_view``), so a malformed
key blanks its whole row instead of one field. The dialect is RFC 4180: ``"`` quotes and doubles
itself; quoted line breaks stay in the value (``multiLine``); an empty unquoted field is NULL while
``""`` is empty text (a NUL ``nullValue`` keeps the two apart); outer spaces are kept.
``multiLine`` stops Spark from splitting one file across tasks, so a scan is parallel over files;
pass ``multi_line=False`` for inputs known to hold no line breaks in values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oblivio.operators.typed import typed_view
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, DeclaredSchema

# Text that marks an empty unquoted field; it cannot be typed in a CSV cell by accident.
NULL_MARK = "\u0000"


def csv_read_options(sep: str = ",", multi_line: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARK,
        "multiLine": str(multi_line).lower(),
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def csv_scan_raw(spark: SparkSession, path: str | list[str], sep: str = ",",
                 multi_line: bool = True) -> DataFrame:
    """Column names from the first file's header, every value as text; bad keys stay visible."""
    return spark.read.options(**csv_read_options(sep, multi_line)).csv(path)


def csv_scan_directory(spark: SparkSession, folder: str, names: list[str] | None = None,
                       sep: str = ",", multi_line: bool = True) -> DataFrame:
    """All files of a folder as one table: each file's first line is skipped, fields bind to
    ``names`` by position. Spark skips names starting with '_' or '.', whatever the extension."""
    names = names or SUBSCRIPTION_SCHEMA.names
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (
        spark.read.options(**csv_read_options(sep, multi_line))
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(folder)
    )


def csv_scan_text(spark: SparkSession, path: str | list[str], schema: DeclaredSchema,
                  sep: str = ",", multi_line: bool = True, check_header: bool = True) -> DataFrame:
    """The declared columns as text, bound by position. With ``check_header`` Spark compares each
    file's header with the declared names and fails on a mismatch instead of shifting values."""
    return (
        spark.read.options(**csv_read_options(sep, multi_line))
        .option("enforceSchema", str(not check_header).lower())
        .schema(schema.text_struct())
        .csv(path)
    )


def csv_scan_typed(spark: SparkSession, path: str | list[str],
                   schema: DeclaredSchema = SUBSCRIPTION_SCHEMA, sep: str = ",",
                   multi_line: bool = True, check_header: bool = True) -> DataFrame:
    """Typed scan under a declared schema (any of the four forms), whatever the files' sizes."""
    return typed_view(csv_scan_text(spark, path, schema, sep, multi_line, check_header), schema)


csv_scan_json_schema = csv_scan_typed
csv_scan_column_list = csv_scan_typed
csv_scan_struct = csv_scan_typed


def csv_scan_by_name(spark: SparkSession, path: str | list[str], schema: DeclaredSchema,
                     sep: str = ";", multi_line: bool = True) -> DataFrame:
    """Fields bound by header name: files are read together only if their headers are the same."""
    first = spark.read.options(wholetext="false").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    # The header is the first line of the block that starts a file.
    headers = first.where("start = 0").groupBy("file").agg(F.first("value").alias("header")).groupBy(
        "header").agg(F.collect_list("file").alias("files")).collect()
    tables = []
    for row in headers:
        raw = csv_scan_raw(spark, row["files"], sep=sep, multi_line=multi_line)
        missing = [n for n in schema.names if n not in raw.columns]
        if missing:
            raise ValueError(f"header lacks declared columns {missing}")
        tables.append(typed_view(raw.select(*schema.names), schema))
    if not tables:
        raise ValueError(f"no CSV file with a header at {path}")
    return reduce(DataFrame.unionByName, tables)
