"""Streaming jobs over the recorded log topic, the table ``stream_records``.

Each job replays the topic as archived files.  The resumable ones take its
first half, stop, and continue from their checkpoint when the rest arrives;
each half is one micro-batch, so a long topic takes larger batches, not more.
For a live topic, pass the stream of ``topic.read_kafka_topic`` to the same
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adpulse.session import new_work_dir
from adpulse.sources.tables import read_output, read_table
from adpulse.streaming import archive, clicks, topic

# Records of one topic partition in a file that is read together with others:
# enough for few files, and few enough for many tasks to share a long topic.
RECORDS_PER_FILE = 5_000


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic through rate-limited micro-batches into a file sink."""
    folder = new_work_dir(spark, "topic")
    archive.publish(archive.with_positions(read_table(spark, tables_dir, "stream_records")), folder)
    sink, ckpt = new_work_dir(spark, "ingest-sink"), new_work_dir(spark, "ingest-ckpt")
    q = topic.start_ingest(topic.read_topic_files(spark, folder), sink, ckpt)
    q.processAllAvailable()
    q.stop()
    return read_output(spark, sink, topic.TOPIC_FILE_SCHEMA)


def _replay_in_two_runs(spark: SparkSession, tables_dir: str, start: Callable[[DataFrame], StreamingQuery],
                        schema: StructType = topic.TOPIC_FILE_SCHEMA) -> None:
    folder = new_work_dir(spark, "topic")
    records = archive.with_positions(read_table(spark, tables_dir, "stream_records"))
    early = F.col("_pos") * 2 < F.col("_n")
    for half in (records.where(early), records.where(~early)):
        archive.publish(half, folder, RECORDS_PER_FILE)
        start(topic.read_topic_files(spark, folder, None, schema)).awaitTermination()


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resumable ingest: every record once, across a stop and a restart."""
    sink, ckpt = new_work_dir(spark, "resume-sink"), new_work_dir(spark, "resume-ckpt")
    _replay_in_two_runs(spark, tables_dir, lambda s: topic.start_ingest(s, sink, ckpt, available_now=True))
    return read_output(spark, sink, topic.TOPIC_FILE_SCHEMA)


def _totals(spark: SparkSession, tables_dir: str, name: str,
            totals: Callable[[DataFrame], DataFrame]) -> DataFrame:
    out, ckpt = new_work_dir(spark, name), new_work_dir(spark, name + "-ckpt")
    _replay_in_two_runs(spark, tables_dir,
                        lambda s: topic.start_totals(totals(s), out, ckpt, available_now=True))
    return topic.read_totals(spark, out, totals(spark.createDataFrame([], topic.TOPIC_FILE_SCHEMA)).schema)


def stream_location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running location report over the topic."""
    return _totals(spark, tables_dir, "location-totals", topic.location_report_stream)


def stream_count_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running row counts per location over the topic."""
    return _totals(spark, tables_dir, "count-totals", topic.count_by_location_stream)


def stream_spend_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running wins and spend per advertiser and hour, re-sent messages counted once."""
    return _totals(spark, tables_dir, "spend-totals", topic.spend_stream)


def stream_click_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the impression that led to it, matched while both arrive."""
    out, ckpt = new_work_dir(spark, "click-matches"), new_work_dir(spark, "click-matches-ckpt")
    _replay_in_two_runs(spark, tables_dir,
                        lambda s: clicks.start_matches(clicks.matched_clicks(s), out, ckpt, available_now=True),
                        topic.TIMED_TOPIC_FILE_SCHEMA)
    return clicks.read_matches(spark, out)
