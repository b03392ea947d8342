"""Take erased and hashed subjects out of the landed CSV files themselves.

A table that forgot a subject would learn the old values again from the files it was loaded from. Here
the records of such subjects are found in the files as a load would read them. Erased ones vanish with
all their lines; of hashed ones only the personal fields change. All other text of a file stays as it was,
quotes, line ends and byte-order mark included, and files without such a record aren't touched.

New files are first written beside the landing folder, then moved over the old ones one by one. A stopped
run is finished or undone by the next, so no old copy remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oblivio.functions.digests import md5_text
from oblivio.functions.keys import parse_key
from oblivio.operators.joins import broadcast_if_small, broadcast_rows, left_join_unique
from oblivio.plans.requests import batch_actions
from oblivio.sources import fs, landing
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, DeclaredSchema


def subject_records(lines: DataFrame, actions: DataFrame, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA,
                    block_lines: int = landing.BLOCK_LINES) -> DataFrame:
    """``file_path, line_no, line_count, header, fields, _drop`` of each landed record whose subject is in
    ``actions`` (``subject_id, _drop``), however many fields it has.

    A record with a quote that is never closed isn't read: what belongs to it can't be told."""
    records = landing.records_after_header(lines, len(schema.names), block_lines=block_lines).where(
        F.coalesce(landing.names_match(F.col("header"), schema.names), F.lit(False))
        & (landing.quote_count("record") % 2 == 0))
    key_type = next(c.spark_type for c in schema.columns if c.is_key)
    (key,) = landing.bind_by_name(records, [schema.key])
    keyed = records.withColumn("_key", parse_key(key, key_type)).where(F.col("_key").isNotNull())
    return left_join_unique(keyed, actions, "_key", "subject_id").where("subject_id IS NOT NULL").select(
        "file_path", "line_no", "line_count", "header", "fields", "_drop")


def _hashed_text(personal: list[str]):
    """The record in ``_raw``, personal fields with a value replaced by their digests."""
    names = landing.header_names(F.col("header"))
    def changed(sep: str):
        # With a separator in front, each field is one match, its quotes and doubled quotes included.
        raw = F.regexp_extract_all(F.concat(F.lit(sep), "_raw"),
                                   F.lit(f'{sep}(?:"(?:[^"]++|"")*+"[^{sep}]*+|[^{sep}]*+)'), F.lit(0))
        return F.substring(F.array_join(F.transform(raw, lambda field, i: F.when(
            F.get(names, i).isin(personal) & F.get(F.col("fields"), i).isNotNull(),
            F.concat(F.lit(sep), md5_text(F.get(F.col("fields"), i)))).otherwise(field)), ""), 2, 1 << 30)
    return F.when(landing.header_delimiter(F.col("header")) == ";", changed(";")).otherwise(changed(","))


def scrubbed_lines(lines: DataFrame, actions: DataFrame, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA,
                   block_lines: int = landing.BLOCK_LINES) -> DataFrame:
    """``file_path, line_no, part, line`` of the files that change, in the order of ``line_no, part``:
    a changed record has the number of its first line and its own lines as parts."""
    found = subject_records(lines, actions, schema, block_lines).checkpoint()
    files, _ = broadcast_if_small(found.select("file_path").distinct(), broadcast_rows(wide=True))
    members = found.select("file_path", F.col("line_no").alias("_first"), "_drop", F.explode(
        F.sequence("line_no", F.col("line_no") + F.col("line_count") - 1)).alias("line_no"))
    members, _ = broadcast_if_small(members)
    touched = lines.join(files, "file_path", "left_semi").join(members, ["file_path", "line_no"], "left")
    kept = touched.where("_first IS NULL").select("file_path", "line_no", F.lit(0).alias("part"), "line")
    # One row per record, whose lines are few.
    raw = touched.where("NOT _drop").groupBy("file_path", F.col("_first").alias("line_no")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "line")))["line"], "\n").alias("_text"))
    end = F.regexp_extract("_text", r"\r?\z", 0)
    hashed = raw.join(found.where("NOT _drop").select("file_path", "line_no", "header", "fields"), ["file_path", "line_no"])
    hashed = hashed.withColumn("_raw", F.regexp_replace("_text", r"\r\z", "")).select(
        "file_path", "line_no", F.posexplode(F.split(F.concat(_hashed_text(schema.personal), end), "\n")).alias("part", "line"))
    return kept.unionByName(hashed)


def write_files(lines: DataFrame, folder: str) -> dict[str, str]:
    """Write ``lines`` (``file_path, line_no, part, line``) as one text file per ``file_path`` somewhere
    under ``folder``, and return where each is. A file is written by one task, as it is one stream."""
    spark = lines.sparkSession
    lines.repartition("file_path").select(F.xxhash64("file_path").alias("file"), "file_path", "line_no", "part", "line"
        ).sortWithinPartitions("file", "file_path", "line_no", "part").select(F.col("line").alias("value"), "file").write.partitionBy(
        "file").option("lineSep", "\n").text(folder)
    places = {}
    for name, number in lines.select("file_path", F.xxhash64("file_path")).distinct().collect():
        (part,) = [n for n in fs.list_names(spark, f"{folder}/file={number}") if n.startswith("part-")]
        places[name] = f"{folder}/file={number}/{part}"
    return places


def move_files(spark: SparkSession, places: dict[str, str], root: str) -> None:
    """Move written files to their places under ``root``, over what is there."""
    for name, place in sorted(places.items()):
        target = f"{root}/{name}"
        if fs.exists(spark, place):
            if fs.exists(spark, target):
                fs.replace(spark, place, target)
            else:
                fs.make_folder(spark, target.rsplit("/", 1)[0])
                if not fs.rename(spark, place, target):
                    raise OSError(f"could not move {place} to {target}")


def _finish(spark: SparkSession, root: str, staging: str) -> None:
    """Move what a complete staging folder still holds, then remove the folder; drop an incomplete one."""
    listed = fs.read_text(spark, f"{staging}/_FILES")
    if listed is not None:
        move_files(spark, dict(row.split("\t") for row in listed.splitlines()), root)
    if fs.exists(spark, staging):
        fs.delete(spark, staging)


def scrub_landing_files(spark: SparkSession, root: str, outcomes: DataFrame,
                        schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> list[str]:
    """Erase or hash the subjects of applied requests in the CSV files below ``root``; returns the files
    that changed.

    ``outcomes`` are those of a request batch. Files are read whose header names the declared columns,
    whatever their extension; names that start with '_' or '.' are not. Run again after a stop, the
    job finishes the files that were ready before it looks for more. A subject's digests are its own
    values from then on, so scrub a file once per hasher request."""
    root = fs.qualify(spark, root)
    parent, name = root.rsplit("/", 1)
    staging = f"{parent}/_{name}.scrubbed"
    _finish(spark, root, staging)
    # Several steps need the lines. Few files hold most of them, so they are also dealt evenly over tasks.
    landing.read_landed_lines(spark, root).repartition("file_path", "line_no").write.parquet(f"{staging}/lines")
    lines = spark.read.parquet(f"{staging}/lines")
    changed = scrubbed_lines(lines, batch_actions(outcomes), schema).checkpoint()
    if changed.isEmpty():
        _finish(spark, root, staging)
        return []
    places = write_files(changed, f"{staging}/files")
    fs.write_text(spark, f"{staging}/_FILES", "".join(f"{k}\t{v}\n" for k, v in places.items()))
    _finish(spark, root, staging)
    return sorted(places)
