"""One large CSV file read by many tasks, quoted line breaks included.

Spark's own reader gives a file whose values may hold line breaks to a single task. Here the file is read as
lines, which can be split anywhere, and lines are put together into records where a quoted value spans
several. This gives the same rows only if every quote encloses a whole field, so files are checked for that
first and refused otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oblivio.operators.typed import typed_view
from oblivio.sources import fs, landing
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, DeclaredSchema


class UnsplittableFileError(ValueError):
    """A file that only a reader starting at its top can take apart."""


def has_stray_quote(record: Column, sep: str) -> Column:
    """Whether a quote stands inside an unquoted field, or isn't closed at the field's end."""
    marked = F.regexp_replace(record, '"[^"]*"', "\u0001")
    return F.contains(marked, F.lit('"')) | marked.rlike(f"[^{sep}\u0001]\u0001|\u0001[^{sep}\u0001]")


def csv_scan_split(spark: SparkSession, path: str, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA,
                   sep: str = ",", block_lines: int = landing.BLOCK_LINES) -> DataFrame:
    """The rows of ``csv_scan_typed``, each file being spread over as many tasks as it has splits.

    Files are read once for the check. A header other than the declared names, or a stray quote, raises
    ``UnsplittableFileError`` naming one such file and line."""
    reader = spark.read.option("lineSep", "\n").text(path)
    lines = landing.number_lines(landing.text_lines(reader), fs.qualify(spark, path))
    records = landing.assemble_records(lines, block_lines)
    top = F.col("line_no") == 1
    wrong = (top & (F.col("record") != sep.join(schema.names))) | (~top & has_stray_quote(F.col("record"), sep))
    found = records.where(wrong).select("file_path", "line_no").first()
    if found is not None:
        raise UnsplittableFileError(f"line {found['line_no']} of {found['file_path']} needs a reader that takes whole files")
    parsed = landing.split_fields(records.where(~top), len(schema.names), sep)
    return typed_view(parsed.select(*landing.bind_by_position(parsed, schema.names)), schema)
