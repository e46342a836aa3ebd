"""Consuming the log topic: rate-limited micro-batches with checkpointed positions.

The topic is read from its earliest position.  Progress (the offsets of
every partition) lives in the query's checkpoint folder, so a stopped job
restarts exactly where it left off, new partitions included, and the file
sinks used here write every record exactly once.

Two source kinds are supported with the same output columns
``[part_no, rec_offset, value]``: a Kafka topic, and a folder of archived
topic files (Parquet with ``part_no``, ``rec_offset``, ``value`` columns),
useful for replays and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from adpulse.functions.dates import request_hour
from adpulse.operators import measures, reports
from adpulse.sources import raw_log
from adpulse.sources.tables import read_output

# At most this many records per topic partition enter one micro-batch.
RECORDS_PER_PARTITION = 300
# Micro-batch interval.
TRIGGER_INTERVAL = "3 seconds"

# Columns read from archived topic files.
TOPIC_FILE_SCHEMA = StructType([
    StructField("part_no", IntegerType(), True),
    StructField("rec_offset", LongType(), True),
    StructField("value", StringType(), True),
])

# The same with the time at which the broker took a record.
TIMED_TOPIC_FILE_SCHEMA = StructType([*TOPIC_FILE_SCHEMA.fields, StructField("rec_ts", TimestampType(), True)])


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, partitions: int,
                     records_per_partition: int = RECORDS_PER_PARTITION,
                     options: dict[str, str] | None = None) -> DataFrame:
    """``[part_no, rec_offset, value, rec_ts]`` of a Kafka topic from its earliest offsets.

    ``maxOffsetsPerTrigger`` caps a batch at ``records_per_partition`` times
    the partition count, which Kafka splits across partitions by their lag.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("maxOffsetsPerTrigger", str(records_per_partition * partitions)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("partition").alias("part_no"),
                                F.col("offset").alias("rec_offset"),
                                F.col("value").cast("string").alias("value"),
                                F.col("timestamp").alias("rec_ts"))


def read_topic_files(spark: SparkSession, path: str, files_per_batch: int | None = 1,
                     schema: StructType = TOPIC_FILE_SCHEMA) -> DataFrame:
    """``[part_no, rec_offset, value]`` of archived topic files, oldest first.

    Each file holds at most ``RECORDS_PER_PARTITION`` records of any one
    partition, so ``files_per_batch = 1`` keeps the same per-partition cap
    as the Kafka reader.  ``None`` takes all files that have arrived at once:
    files written by one job have no order, so a job that forgets what is old
    must not see them one after another.  Only the columns of ``schema`` are read.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path).select(*schema.names)


def start_ingest(stream: DataFrame, sink_path: str, checkpoint_path: str,
                 trigger_interval: str = TRIGGER_INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Write every record's ``[part_no, rec_offset, value]`` to a Parquet folder sink.

    Nothing is parsed, filtered or deduplicated.  The sink and the
    checkpoint together give exactly-once output across restarts.
    """
    writer = (stream.select("part_no", "rec_offset", "value").writeStream
              .format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger_interval)
    return writer.start()


def typed_stream(stream: DataFrame) -> DataFrame:
    """Typed ad-log rows of the non-NULL records that pass the ingest gate."""
    values = stream.where(F.col("value").isNotNull()).select(F.col("value").alias("line"))
    return raw_log.cast_log_columns(values)


def location_report_stream(stream: DataFrame) -> DataFrame:
    """Running nine-measure totals per location (state kept across batches)."""
    return reports.location_report(typed_stream(stream))


def count_by_location_stream(stream: DataFrame) -> DataFrame:
    """Running row counts per location (state kept across batches)."""
    return reports.count_by_location(typed_stream(stream))


def spend_stream(stream: DataFrame) -> DataFrame:
    """``[advertisersid, hour, wins, ad_spend, ad_cost]``: running totals of won bids.

    Messages with the same text are one message, however far apart they
    arrive, so their digests stay in the state for good.  Only won bids are
    looked at, which keeps that state small: equal texts are all won or all not.
    """
    values = stream.where(F.col("value").isNotNull()).select(
        F.col("value").alias("line"), F.unhex(F.sha2("value", 256)).alias("_message"))
    typed = raw_log.cast_log_columns(values, keep=("_message",)).where(measures.win())
    once = (typed.select("_message", "advertisersid", request_hour().alias("hour"), *measures.WIN_INPUTS)
            .dropDuplicates(["_message"]))
    return once.groupBy("advertisersid", "hour").agg(*measures.win_aggregates())


# Complete versions of running totals kept side by side, so that a reader has
# this many batches less one to finish before its version is replaced.
VERSIONS_KEPT = 8


def start_totals(totals: DataFrame, out_path: str, checkpoint_path: str,
                 trigger_interval: str = TRIGGER_INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Keep the complete current totals in ``out_path``; :func:`read_totals` reads them.

    Totals live in the query's state store, so a restart on the same
    checkpoint continues them.  Each batch writes a version of its own in place
    of the oldest one, and the newest is never touched.  A new checkpoint needs
    a new ``out_path``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumns({"_batch": F.lit(batch_id).cast("long"),
                            "_slot": F.lit(batch_id % VERSIONS_KEPT)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_slot").parquet(out_path))

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger_interval)
    return writer.start()


def read_totals(spark: SparkSession, path: str, columns: StructType | None = None) -> DataFrame:
    """The newest complete version of the totals that :func:`start_totals` keeps in ``path``.

    With the totals' ``columns``, a job that has not published anything yet has no rows.
    """
    if columns is None:
        versions = spark.read.parquet(path)
    else:
        version = [StructField("_batch", LongType()), StructField("_slot", IntegerType())]
        versions = read_output(spark, path, StructType([*columns.fields, *version]))
    newest = versions.agg(F.max("_batch").alias("n")).first()["n"]
    return versions.where(F.col("_batch") == F.lit(newest)).drop("_batch", "_slot")
