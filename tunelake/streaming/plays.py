"""Streams of landed listening lines.

Landed play files arrive in a landing folder over time. A line can land several times (repeats, file
tails sent again), its copies may differ, and an earlier copy may arrive after a later one. The
earliest valid copy counts, whatever the batches.

* :func:`start_line_ingest` merges each micro-batch into a line table keyed by
  ``(src_file, line_no)``. A copy is appended if the table has no earlier one; with it goes the copy
  that it replaces. :func:`read_line_table` gives the earliest copy of each line. Invalid lines go to
  a quarantine table of the same kind.
* :func:`start_activity_stream` does the same and keeps per-listener counts: each micro-batch adds
  what its new copies count and takes away what the replaced ones did.

Rows carry the number of their micro-batch. A batch that is repeated after a failure looks only at
earlier ones, so it comes to the same changes and counts nothing twice. The tables are partitioned by
a hash bucket of the file name; a batch compares its lines only with those of the same files and line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tunelake.functions.validation import play_failure_reason, valid_play_line
from tunelake.operators.cleaning import LINE_KEY
from tunelake.operators.joins import sized_keys
from tunelake.session import materialized

#: Columns of a landed listening line.
LANDED_PLAY_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("song_id", StringType(), True),
        StructField("plays", IntegerType(), True),
        StructField("src_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("landed_at", TimestampType(), True),
    ]
)

#: What a copy of a line says, in the order that decides between copies landed at the same time.
COPY = "first_landed_at timestamp, user_id string, song_id string, plays int, reason string"

#: Rows of the line tables; ``reason`` is null for valid lines.
LINE_TABLE_SCHEMA = f"src_file string, line_no long, copy struct<{COPY}>, replaced struct<{COPY}>, batch_id long, file_bucket int"

#: Changes of listeners' counts, per micro-batch.
ACTIVITY_SCHEMA = "user_id string, song_count long, play_count long, batch_id long"

#: Lines of one file that are merged in the same task, at most.
STRETCH = 1_000_000


def landed_play_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed listening lines from Parquet files anywhere under ``landing_dir``,
    oldest files first."""
    reader = (
        spark.readStream.schema(LANDED_PLAY_SCHEMA)
        .option("latestFirst", False)
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _file_bucket(buckets: int):
    """Hash bucket of the line's file: the partition column of the line tables."""
    return F.pmod(F.xxhash64("src_file"), F.lit(buckets)).cast("int")


def _create_table(spark: SparkSession, table_dir: str, schema: str, partition: str) -> None:
    """Make sure that the table's folder is there, so that it can be read before the first rows."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition).parquet(table_dir)


def _sent_files(lines: DataFrame, buckets: int) -> DataFrame:
    """Files of a batch, each with its bucket and the first and last line number that the batch has of it."""
    ranges = lines.groupBy("src_file").agg(F.min("line_no").alias("first_no"), F.max("line_no").alias("last_no"))
    return sized_keys(ranges.withColumn("file_bucket", _file_bucket(buckets)))  # one row per file


def _merge(lines: DataFrame, table_dir: str, buckets: int, batch_id: int, sent: DataFrame | None = None) -> DataFrame:
    """The landed copies that the table has no earlier or equal one of, with those that they replace.

    Of the table, only the lines that a file of the batch may have sent again are looked at. They and the
    batch are dealt once, as the table is partitioned, so a batch adds few files per bucket. ``sent``, the
    :func:`_sent_files` of the lines or of more, can be passed in when several tables take in one batch.
    """
    spark = lines.sparkSession
    reason = F.col("reason") if "reason" in lines.columns else F.lit(None).cast("string").alias("reason")
    copy = F.struct(F.col("landed_at").alias("first_landed_at"), "user_id", "song_id", "plays", reason)
    landed = lines.select(*LINE_KEY, copy.alias("copy"), _file_bucket(buckets).alias("file_bucket"))
    sent = _sent_files(lines, buckets) if sent is None else sent
    held = sent.agg(F.collect_set("file_bucket").alias("buckets")).first()["buckets"]  # at most ``buckets`` numbers
    known = (
        spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_dir)
        .where(F.col("file_bucket").isin(held) & (F.col("batch_id") < batch_id))
        .join(sent.drop("file_bucket"), "src_file")
        .where(F.col("line_no").between(F.col("first_no"), F.col("last_no")))
        .select(*LINE_KEY, F.col("copy").alias("replaced"), "file_bucket")
    )
    place = ["file_bucket", "stretch"]
    stretch = F.floor(F.col("line_no") / STRETCH).alias("stretch")
    dealt = landed.unionByName(known, allowMissingColumns=True).select("*", stretch).repartition(*place)
    merged = dealt.groupBy(*place, *LINE_KEY).agg(F.min("copy").alias("copy"), F.min("replaced").alias("replaced"))
    earlier = merged.where("copy is not null and (replaced is null or copy < replaced)")
    return earlier.select(*LINE_KEY, "copy", "replaced", F.lit(batch_id).cast("long").alias("batch_id"), "file_bucket")


def _append(fresh: DataFrame, table_dir: str) -> None:
    fresh.write.mode("append").partitionBy("file_bucket").parquet(table_dir)


def _start(stream: DataFrame, merge, checkpoint_dir: str, available_now: bool, query_name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_line_ingest(
    stream: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    buckets: int = 64,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Merge landed lines into a line table keyed by ``(src_file, line_no)``.

    Valid lines (all rules pass) land in ``table_dir``, invalid ones in ``quarantine_dir`` with the
    first rule they break. Read both with :func:`read_line_table`; they don't depend on batch sizes,
    on the order of arrival, on lines sent again or on restarts.
    """
    for path in (table_dir, quarantine_dir):
        _create_table(stream.sparkSession, path, LINE_TABLE_SCHEMA, "file_bucket")

    def merge(batch: DataFrame, batch_id: int) -> None:
        sent = _sent_files(batch, buckets)
        failed = batch.withColumn("reason", play_failure_reason()).where("reason is not null")
        _append(_merge(batch.where(valid_play_line()), table_dir, buckets, batch_id, sent), table_dir)
        _append(_merge(failed, quarantine_dir, buckets, batch_id, sent), quarantine_dir)

    return _start(stream, merge, checkpoint_dir, available_now, query_name)


def read_line_table(spark: SparkSession, table_dir: str, unresolved_songs: DataFrame | None = None) -> DataFrame:
    """Each line of a table written by :func:`start_line_ingest` once, as its earliest copy says.

    With ``unresolved_songs`` (a ``song_id`` table), lines whose earliest copy names such a song are
    left out; a later copy with another song doesn't bring them back.
    """
    table = spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_dir)
    # the bucket follows from the file name
    lines = table.groupBy(*LINE_KEY).agg(F.min("copy").alias("copy")).select(*LINE_KEY, "copy.*")
    return lines if unresolved_songs is None else lines.join(sized_keys(unresolved_songs.select("song_id")), "song_id", "left_anti")


def start_activity_stream(
    stream: DataFrame,
    unresolved_songs: DataFrame,
    table_dir: str,
    changelog_dir: str,
    checkpoint_dir: str,
    buckets: int = 64,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep per-listener ``song_count`` and ``play_count`` of cleaned lines up to date.

    Lines are merged into a line table of their own at ``table_dir``. Each micro-batch writes how the
    counts of its listeners change to ``changelog_dir``; lines of unresolved songs count nothing.
    :func:`read_activity` adds the changes up.
    """
    spark = stream.sparkSession
    _create_table(spark, table_dir, LINE_TABLE_SCHEMA, "file_bucket")
    _create_table(spark, changelog_dir, ACTIVITY_SCHEMA, "batch_id")
    flagged = sized_keys(unresolved_songs.select("song_id").distinct())

    def merge(batch: DataFrame, batch_id: int) -> None:
        # written first, since it reads the table that it is appended to
        fresh = materialized(_merge(batch.where(valid_play_line()), table_dir, buckets, batch_id), "streams/fresh")
        _append(fresh, table_dir)
        sides = F.array(F.struct(F.lit(1).alias("sign"), "copy.*"), F.struct(F.lit(-1).alias("sign"), "replaced.*"))
        counted = fresh.select(F.inline(sides)).where("user_id is not null").join(flagged, "song_id", "left_anti")
        changes = counted.groupBy("user_id").agg(
            F.sum("sign").cast("long").alias("song_count"), F.sum(F.col("sign") * F.col("plays").cast("long")).alias("play_count")
        )
        changes.write.mode("overwrite").parquet(f"{changelog_dir}/batch_id={batch_id}")

    return _start(stream, merge, checkpoint_dir, available_now, query_name)


def read_activity(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Current per-listener activity: the sum of all changes, for listeners with any line."""
    changes = spark.read.schema(ACTIVITY_SCHEMA).parquet(changelog_dir)
    totals = changes.groupBy("user_id").agg(F.sum("song_count").alias("song_count"), F.sum("play_count").alias("play_count"))
    return totals.where("song_count > 0")
