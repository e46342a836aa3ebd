"""Resumable topic consumption on archived topic files."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from adpulse.plans import streams
from adpulse.schema import LOG_COLUMNS
from adpulse.streaming import archive, clicks, topic


def _publish(spark, folder, rows):
    (spark.createDataFrame(rows, "part_no int, rec_offset long, value string")
     .coalesce(1).write.mode("append").parquet(folder))


def test_restart_neither_loses_nor_repeats(spark, scratch_dir):
    folder, sink, ckpt = (os.path.join(scratch_dir, x) for x in ("topic", "sink", "ckpt"))
    _publish(spark, folder, [(0, 1, "a"), (0, 2, None)])
    topic.start_ingest(topic.read_topic_files(spark, folder), sink, ckpt, available_now=True).awaitTermination()
    _publish(spark, folder, [(1, 1, "c"), (0, 3, "a")])
    topic.start_ingest(topic.read_topic_files(spark, folder), sink, ckpt, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == [(0, 1, "a"), (0, 2, None), (0, 3, "a"), (1, 1, "c")]


def test_running_counts_survive_restart(spark, scratch_dir):
    folder, out, ckpt = (os.path.join(scratch_dir, x) for x in ("topic", "out", "ckpt"))
    line = ",".join(["s"] + [""] * 23 + ["P", "C"] + [""] * 59)
    _publish(spark, folder, [(0, 1, line), (0, 2, "short,line")])
    run = lambda: topic.start_totals(topic.count_by_location_stream(topic.read_topic_files(spark, folder)),
                                     out, ckpt, available_now=True).awaitTermination()
    run()
    _publish(spark, folder, [(0, 3, line), (0, 4, None)])
    run()
    assert [tuple(r) for r in topic.read_totals(spark, out).collect()] == [("P", "C", 2)]


def test_replay_keeps_the_limit_of_each_batch(spark, scratch_dir):
    folder, sink, ckpt = (os.path.join(scratch_dir, x) for x in ("topic", "sink", "ckpt"))
    records = spark.range(1500).select(
        F.when(F.col("id") < 700, 0).otherwise(1).alias("part_no"), (F.col("id") + 5).alias("rec_offset"),
        F.lit(None).cast("string").alias("rec_key"), F.col("id").cast("string").alias("value"),
        F.current_timestamp().alias("rec_ts"))
    archive.publish(archive.with_positions(records), folder)
    sizes = []

    def note(batch, _):
        sizes.extend(r["count"] for r in batch.groupBy("part_no").count().collect())

    (topic.read_topic_files(spark, folder).writeStream.foreachBatch(note)
     .option("checkpointLocation", ckpt).trigger(availableNow=True).start().awaitTermination())
    assert sum(sizes) == 1500 and max(sizes) == topic.RECORDS_PER_PARTITION


def test_long_topic_takes_no_more_batches(spark, scratch_dir):
    length = 4 * topic.RECORDS_PER_PARTITION
    (spark.range(length).select(F.lit(0).alias("part_no"), F.col("id").alias("rec_offset"),
                                F.lit(None).cast("string").alias("rec_key"), F.col("id").cast("string").alias("value"),
                                F.current_timestamp().alias("rec_ts"))
     .write.parquet(os.path.join(scratch_dir, "stream_records.parquet")))
    batches = []

    def start(stream):
        return (stream.writeStream.foreachBatch(lambda batch, _: batches.append([r.rec_offset for r in batch.collect()]))
                .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start())

    streams._replay_in_two_runs(spark, scratch_dir, start)
    assert [sorted(b) for b in batches] == [[*range(length // 2)], [*range(length // 2, length)]]


def test_resent_messages_count_once_across_restarts(spark, scratch_dir):
    folder, out, ckpt = (os.path.join(scratch_dir, x) for x in ("topic", "out", "ckpt"))
    won = {"advertisersid": "7", "adorderid": "3", "winprice": "1500", "adpayment": "500", "iseffective": "1",
           "isbilling": "1", "isbid": "1", "iswin": "1"}

    def line(**values):
        return ",".join((won | values).get(name, "") for name, _ in LOG_COLUMNS[:-1]) + ",1"

    first = line(requestdate="2026/06/01 23:59:59")
    for rows in ([(0, 1, first), (1, 1, first), (0, 2, line(requestdate="2026-06-01 24:00:00"))],
                 [(0, 3, first), (0, 4, line(requestdate="2026-06-01 23:00")), (0, 5, line(iswin="0")), (0, 6, None)]):
        _publish(spark, folder, rows)
        topic.start_totals(topic.spend_stream(topic.read_topic_files(spark, folder)), out, ckpt,
                           available_now=True).awaitTermination()
    got = {r.hour: (r.advertisersid, r.wins, r.ad_spend, r.ad_cost) for r in topic.read_totals(spark, out).collect()}
    assert got == {"2026-06-01 23": (7, 2, 3.0, 1.0), None: (7, 1, 1.5, 0.5)}


STREAM_JOBS = [streams.stream_ingest, streams.stream_resume, streams.stream_location_report,
               streams.stream_count_by_location, streams.stream_spend_monitor, streams.stream_click_join]


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("values", [[], [None, "short,line"]], ids=["no-records", "no-usable-record"])
def test_topic_without_usable_records(spark, scratch_dir, job, values):
    (spark.createDataFrame([(0, i, None, v, datetime(2026, 6, 1)) for i, v in enumerate(values)],
                           "part_no int, rec_offset long, rec_key string, value string, rec_ts timestamp")
     .write.parquet(os.path.join(scratch_dir, "stream_records.parquet")))
    out = job(spark, scratch_dir)
    assert out.columns and out.count() == (len(values) if "rec_offset" in out.columns else 0)


def test_clicks_find_impressions_that_arrive_later(spark, scratch_dir):
    folder, out, ckpt = (os.path.join(scratch_dir, x) for x in ("topic", "out", "ckpt"))

    def event(session, mode, advertiser, second):
        own = {"sessionid": session, "requestmode": str(mode), "iseffective": "1", "advertisersid": str(advertiser),
               "requestdate": "2026-06-01 10:00:{:02}".format(second)}
        return ",".join(own.get(name, "") for name, _ in LOG_COLUMNS[:-1]) + ",1"

    click = event("a", 3, 0, 30)
    # Each run: hours of arrival, then the message.
    runs = [[(1, click), (1, event("b", 3, 0, 5)), (0, event("c", 2, 9, 1))],
            [(2, event("a", 2, 7, 10)), (2, event("a", 2, 8, 31)), (30, click), (30, event("c", 3, 0, 9))],
            [(3, event("a", 2, 6, 20)), (3, event("a", 2, 5, 20)), (26, event("a", 2, 4, 29))]]
    for run in runs:
        (spark.createDataFrame([(0, 1, v, datetime(2026, 6, 1) + timedelta(hours=h)) for h, v in run],
                               "part_no int, rec_offset long, value string, rec_ts timestamp")
         .coalesce(1).write.mode("append").parquet(folder))
        stream = topic.read_topic_files(spark, folder, schema=topic.TIMED_TOPIC_FILE_SCHEMA)
        clicks.start_matches(clicks.matched_clicks(stream), out, ckpt, available_now=True).awaitTermination()
    got = {r.sessionid: (r.advertisersid, r.seconds_to_click) for r in clicks.read_matches(spark, out).collect()}
    assert got == {"a": (5, 10), "b": (None, None), "c": (None, None)}


def test_old_messages_are_forgotten_without_batches_of_their_own(spark, scratch_dir):
    folder, out, ckpt = (os.path.join(scratch_dir, x) for x in ("topic", "out", "ckpt"))
    shown = {"requestmode": "2", "iseffective": "1", "requestdate": "2026-06-01 10:00:00"}
    rest = ",".join(shown.get(name, "") for name, _ in LOG_COLUMNS[1:-1]) + ",1"
    setting = spark.conf.get(clicks.NO_DATA_BATCHES)
    runs = []
    # Each run: sessions and the day on which they arrive.
    for arrivals in ([("a", 1), ("b", 5)], [("c", 6)]):
        (spark.createDataFrame([(0, 1, session + "," + rest, datetime(2026, 6, day)) for session, day in arrivals],
                               "part_no int, rec_offset long, value string, rec_ts timestamp")
         .coalesce(1).write.mode("append").parquet(folder))
        stream = topic.read_topic_files(spark, folder, schema=topic.TIMED_TOPIC_FILE_SCHEMA)
        query = clicks.start_matches(clicks.matched_clicks(stream), out, ckpt, available_now=True)
        query.awaitTermination()
        runs.append([(p.numInputRows, p.stateOperators[0].numRowsUpdated) for p in query.recentProgress])
    # The second run takes in session c and forgets the message of session a.
    assert runs == [[(2, 2)], [(1, 2)]]
    assert spark.conf.get(clicks.NO_DATA_BATCHES) == setting


def test_long_topic_loses_no_clicks(spark, scratch_dir):
    # Twenty days of arrivals, one click in every 30 hours.
    fields = {"requestmode": "3", "iseffective": "1", "requestdate": "2026-06-01 \"10\\:00"}
    rest = ",".join(fields.get(name, "") for name, _ in LOG_COLUMNS[1:-1]) + ",1"
    n = F.col("id")
    (spark.range(16 * topic.RECORDS_PER_PARTITION)
     .select(F.lit(0).alias("part_no"), n.alias("rec_offset"), F.lit(None).cast("string").alias("rec_key"),
             F.when(n % topic.RECORDS_PER_PARTITION == 0, F.concat(n.cast("string"), F.lit("," + rest))).alias("value"),
             F.timestamp_seconds(1_780_000_000 + n * 360).alias("rec_ts"))
     .write.parquet(os.path.join(scratch_dir, "stream_records.parquet")))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = streams.stream_click_join(spark, scratch_dir).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(int(r.sessionid) for r in got) == [*range(0, 16 * topic.RECORDS_PER_PARTITION, topic.RECORDS_PER_PARTITION)]
    assert {(r.click_time, r.advertisersid, r.seconds_to_click) for r in got} == {(fields["requestdate"], None, None)}
