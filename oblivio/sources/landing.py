"""Landed CSV files held as a line table: ``(file_path, line_no, line)``, one physical line per row.

A line belongs to a record of several lines only if a quoted value holds a line break. Such a value
opens on a line with an odd number of quotes and closes on the next such line. Only these rare lines
are shuffled and paired: each file is cut into blocks of ``block_lines`` lines, a window numbers the
odd lines of a block, and the counts of the blocks before give their place in the file. All other
lines are records as they stand and are parsed where they were read. The lines of paired records are
then found by file and number and joined with LF.

Records without quotes are split at the file's delimiter (';' when the header holds one, else ',');
those with quotes go through ``from_csv``, so parsing stays in the JVM. A quote that is never closed
makes one record of its line, which has no valid field count; what follows it in the file is part of
the broken value and is not read.

Dialect (RFC 4180): a leading byte-order mark on line 1 and a line-final CR are dropped; doubled
quotes inside quotes are one quote; quoted line breaks stay in the value; an empty unquoted field
is NULL and ``""`` is empty text; empty lines outside quotes are skipped; short records are padded
with NULL and extra fields dropped, and the field count is kept so callers can reject them.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oblivio.operators.joins import broadcast_if_small, broadcast_rows
from oblivio.plans.workspace import shared_dir
from oblivio.sources.csv_files import NULL_MARK
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA

BLOCK_LINES = 1 << 20

_U = Window.unboundedPreceding


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a line-final CR everywhere and a byte-order mark at the start of line 1."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, r"\A\x{FEFF}", "")).otherwise(text)
    return lines.where(F.col("file_path").isNotNull()).select(
        "file_path", "line_no", text.alias("text")
    )


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def header_delimiter(header: Column) -> Column:
    return F.when(header.contains(";"), F.lit(";")).otherwise(F.lit(","))


def quote_count(text: Column | str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def _quoted_breaks(cleaned: DataFrame, block_lines: int) -> DataFrame:
    """``(file_path, first, last)`` of every record with a quoted line break; ``last`` is NULL for a
    quote that is never closed."""
    block = F.expr(f"(line_no - 1) div {int(block_lines)}")
    odd = cleaned.where(quote_count("text") % 2 == 1).select("file_path", "line_no", block.alias("block"))
    in_file = Window.partitionBy("file_path").orderBy("block").rowsBetween(_U, -1)
    before = odd.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "file_path", "block", F.coalesce(F.sum("n").over(in_file), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("file_path", "block").orderBy("line_no")
    placed = odd.withColumn("place", F.row_number().over(in_block) - 1).join(before, ["file_path", "block"])
    pair = F.expr("(place + before) div 2").alias("pair")
    return placed.groupBy("file_path", pair).agg(
        F.min("line_no").alias("first"),
        F.when(F.count(F.lit(1)) == 2, F.max("line_no")).alias("last")).drop("pair")


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """CSV records of every file, header record included.

    Returns ``file_path, line_no`` (first physical line of the record), ``record`` (lines joined
    by LF), ``line_count`` and ``header`` (line 1 of the file, cleaned).
    """
    shared_dir(lines.sparkSession)
    cleaned = clean_lines(lines)
    breaks = _quoted_breaks(cleaned, block_lines).checkpoint()
    # One row per file: its header and, should a quote stay open, the last line that is read.
    files = cleaned.where("line_no = 1").select(
        "file_path", F.col("text").alias("header"), F.lit(None).cast("bigint").alias("end"))
    files = files.unionByName(breaks.where("last IS NULL").select(
        "file_path", F.lit(None).cast("string").alias("header"), F.col("first").alias("end")))
    files = files.groupBy("file_path").agg(F.max("header").alias("header"), F.max("end").alias("end"))
    files, _ = broadcast_if_small(files, broadcast_rows(wide=True))
    members = breaks.where("last IS NOT NULL").select(
        "file_path", "first", F.explode(F.sequence("first", "last")).alias("line_no"))
    members, _ = broadcast_if_small(members, broadcast_rows(wide=True))

    headed = cleaned.join(files, "file_path", "left").where("end IS NULL OR line_no <= end")
    single = headed.join(members, ["file_path", "line_no"], "left_anti").where("text != ''").select(
        "file_path", "line_no", F.col("text").alias("record"), F.lit(1).cast("bigint").alias("line_count"), "header")
    several = headed.join(members, ["file_path", "line_no"]).groupBy("file_path", "first").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
        F.max("header").alias("header"))
    return single.unionByName(several.select(
        "file_path", F.col("first").alias("line_no"), F.array_join("parts.text", "\n").alias("record"),
        F.size("parts").cast("bigint").alias("line_count"), "header"))


def unread_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``(file_path, line_no, lines_lost)`` for each file with a quote that is never closed: the line that
    opens it, and how many lines after it are not read."""
    cleaned = clean_lines(lines)
    opened = _quoted_breaks(cleaned, block_lines).where("last IS NULL").select("file_path", "first")
    ends = cleaned.groupBy("file_path").agg(F.max("line_no").alias("end"))
    return ends.join(opened, "file_path").select(
        "file_path", F.col("first").alias("line_no"), (F.col("end") - F.col("first")).alias("lines_lost"))


def split_fields(records: DataFrame, width: int = 5, delimiter: Column | str | None = None) -> DataFrame:
    """Add ``fields`` (array of ``width`` texts, padded with NULL) and ``field_count_ok`` (the
    record has exactly ``width`` fields and no open quote). ``delimiter`` defaults to the header's."""
    if delimiter is None:
        delimiter = header_delimiter(F.col("header"))
    elif isinstance(delimiter, str):
        delimiter = F.lit(delimiter)
    ddl = ", ".join(f"f{i} string" for i in range(width)) + ", _bad string"
    # ``from_csv`` builds a reader per record; univocity's default input buffer is a million
    # characters, so a small buffer (refilled as needed for longer records) keeps memory flat.
    opts = {"escape": '"', "quote": '"', "nullValue": NULL_MARK,
            "columnNameOfCorruptRecord": "_bad", "mode": "PERMISSIVE", "inputBufferSize": "4096"}

    def quoted(sep: str) -> Column:
        parse = F.from_csv(F.col("record"), ddl, {**opts, "sep": sep})
        return F.transform(F.array(parse), lambda p: F.struct(
            F.array(*[p[f"f{i}"] for i in range(width)]).alias("fields"),
            (p["_bad"].isNull() & (quote_count("record") % 2 == 0)).alias("ok")))[0]

    def plain(sep: str) -> Column:
        return F.transform(F.array(F.split("record", sep)), lambda p: F.struct(
            F.array(*[F.nullif(F.get(p, F.lit(i)), F.lit("")) for i in range(width)]).alias("fields"),
            (F.size(p) == width).alias("ok")))[0]

    def parsed(sep: str) -> Column:
        return F.when(F.col("record").contains('"'), quoted(sep)).otherwise(plain(sep))

    return records.withColumn("_p", F.when(delimiter == ";", parsed(";")).otherwise(parsed(","))).select(
        *records.columns, F.col("_p.fields").alias("fields"), F.col("_p.ok").alias("field_count_ok"))


def records_after_header(lines: DataFrame, width: int = 5, delimiter: str | None = None,
                         block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records after each file's header (first line), split into ``width`` fields."""
    recs = assemble_records(lines, block_lines).where(F.col("line_no") > 1)
    return split_fields(recs, width, delimiter)


def header_names(header: Column) -> Column:
    return F.split(header, header_delimiter(header))


def names_match(header: Column, names: list[str]) -> Column:
    """The header's names are exactly ``names`` as a set (case counts)."""
    expected = F.array_sort(F.array(*[F.lit(n) for n in names]))
    return F.array_sort(header_names(header)) == expected


def order_match(header: Column, names: list[str]) -> Column:
    return header_names(header) == F.array(*[F.lit(n) for n in names])


def bind_by_position(parsed: DataFrame, names: list[str]) -> list[Column]:
    return [F.col("fields")[i].alias(n) for i, n in enumerate(names)]


def bind_by_name(parsed: DataFrame, names: list[str]) -> list[Column]:
    """Each declared column taken from the field whose header name matches it."""
    hdr = header_names(F.col("header"))
    out = []
    for n in names:
        pos = F.array_position(hdr, F.lit(n)).cast("int")
        out.append(F.when(pos > 0, F.element_at(F.col("fields"), pos)).alias(n))
    return out


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: cleaned header, delimiter and the number of other lines."""
    cleaned = clean_lines(lines)
    return cleaned.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header"),
        F.count(F.when(F.col("line_no") != 1, 1)).alias("data_lines"),
    ).withColumn("delimiter", header_delimiter(F.col("header")))


def comma_schema_header(names: list[str] | None = None) -> str:
    return ",".join(names or SUBSCRIPTION_SCHEMA.names)


def relative_path(absolute: Column, root_uri: str) -> Column:
    """``absolute`` relative to ``root_uri``; scheme and authority are ignored, since Spark and
    Hadoop spell them in more than one way."""
    prefix = urlsplit(root_uri).path.rstrip("/") + "/"
    path = F.regexp_replace(absolute, r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(
        absolute
    )


def text_lines(reader_output: DataFrame) -> DataFrame:
    """``(_abs, _size, _start, _mid, line)`` from a text scan: file, its bytes, split start, a per-task
    increasing id and the line. Kept apart so batch and streaming scans share the numbering."""
    return reader_output.select(
        F.col("_metadata.file_path").alias("_abs"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame, root_uri: str) -> DataFrame:
    """Exact 1-based line numbers for lines read by Spark's splittable text source.

    A split's lines come in order within one task, where ``monotonically_increasing_id`` is
    consecutive, so a line's index in its split is its id minus the split's smallest id. A small
    table with one row per split gives each split its offset in the file (a window over the
    splits of each file). No task ever holds a whole file.

    The text source drops a byte-order mark. A file that is at least two bytes longer than its lines had
    one (a missing line end at its end makes it one shorter), and its first line gets it back."""
    splits = raw.groupBy("_abs", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"),
        F.max("_size").alias("_size"), F.sum(F.octet_length("line") + 1).alias("_bytes")
    )
    whole = Window.partitionBy("_abs")
    in_file = whole.orderBy("_start").rowsBetween(_U, -1)
    splits = splits.select(
        "_abs", "_start", "_first", F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_off"),
        (F.col("_size") - F.sum("_bytes").over(whole) >= 2).alias("_marked")
    )
    numbered = raw.drop("_size").join(splits, ["_abs", "_start"]).withColumn(
        "line_no", (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
    return numbered.select(
        relative_path(F.col("_abs"), root_uri).alias("file_path"), "line_no",
        F.when(F.col("_marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(
            F.col("line")).alias("line"),
    )


def read_landed_lines(spark, root: str) -> DataFrame:
    """Files below ``root`` (any depth) as a line table ``(file_path, line_no, line)``, split
    only at LF so a CR stays in its line; ``file_path`` is relative to ``root``. Files whose
    names start with '_' or '.' are skipped by Spark."""
    from oblivio.sources import fs

    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return number_lines(text_lines(reader), fs.qualify(spark, root))
