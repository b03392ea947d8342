"""Landed subscription files as a file stream: each file loaded once, as it lands.

Spark's file source records in its checkpoint which files each micro-batch took, so a restart
neither reloads nor skips a file. Files are read with the splittable text source; exact line
numbers come from the split each line was read in (``oblivio.sources.landing.number_lines``), so
a very large file is spread over many tasks. The lines then go through the same record parser and
checks as the batch ingest. Each batch writes its records under ``epoch=<batch id>`` in overwrite
mode, partitioned by outcome (loaded rows, and rejects for the quarantine), so a replayed batch
replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oblivio.plans.ingest import landing_outcomes
from oblivio.sources import fs
from oblivio.sources.landing import number_lines
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, DeclaredSchema


def landed_file_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files below ``root`` (any depth) as a stream, split only at LF, with the
    file and split they came from. Names starting with '_' or '.' are skipped by Spark."""
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(root).select(
        F.col("_metadata.file_path").alias("_abs"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value"),
    )


def start_landing_ingest(spark: SparkSession, root: str, output: str, checkpoint: str,
                         schema: DeclaredSchema = SUBSCRIPTION_SCHEMA,
                         files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    root_uri = fs.qualify(spark, root)
    stream = landed_file_stream(spark, root, files_per_trigger)

    def batch(df: DataFrame, epoch_id: int) -> None:
        raw = df.select(
            "_abs", "_size", "_start", F.monotonically_increasing_id().alias("_mid"),
            F.col("value").alias("line"),
        )
        lines = number_lines(raw, root_uri)
        landing_outcomes(lines, schema).write.mode("overwrite").partitionBy("outcome").parquet(
            f"{output}/epoch={epoch_id}"
        )

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def cleaned_table(spark: SparkSession, output: str,
                  schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> DataFrame:
    """Loaded rows of every batch so far."""
    return (
        spark.read.parquet(output)
        .where(F.col("outcome") == "loaded")
        .select(*schema.names, "file_path", "line_no")
    )


def quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).where(F.col("outcome") == "rejected").drop("outcome", "epoch")
