"""Match clicks to the impressions that led to them while both arrive on the log topic.

Each session keeps its recent impressions and clicks in the state store.  A
click is reported as soon as it arrives, and again whenever an impression that
comes later explains it better; readers take the newest report.  So no click
waits for the stream to go on, and none is missing at its end.

There are many sessions with few messages each, and every column costs time for
every session, so messages and reports go to and from Python as one JSON text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from adpulse.functions.dates import request_second
from adpulse.operators.measures import click, impression
from adpulse.sources import raw_log
from adpulse.sources.tables import read_output
from adpulse.streaming.topic import TRIGGER_INTERVAL

# A click and its impression arrive within this time of each other.
ARRIVAL_SECONDS = 24 * 3600
# Partitions of the topic may be this far apart.
PARTITION_DELAY = "2 days"
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

MATCH_SCHEMA = StructType([
    StructField("sessionid", StringType()), StructField("message", LongType()),
    StructField("click_time", StringType()), StructField("advertisersid", IntegerType()),
    StructField("seconds_to_click", LongType())])

# What a session keeps: per message its hash, kind, time, advertiser, arrival
# (microseconds) and the click's time as written; of old messages only the hash.
STATE_FIELDS = {"message": "array<long>", "clicked": "array<boolean>", "second": "array<long>",
                "advertiser": "array<int>", "arrival": "array<long>", "written": "array<string>", "old": "array<long>"}
STATE_SCHEMA = ", ".join("{} {}".format(*field) for field in STATE_FIELDS.items())

Message = tuple[bool, int | None, int, int, str | None]


def _best(one: Message, shown: list[Message]) -> tuple[int | None, int | None]:
    """Advertiser and delay of the latest impression that can explain a click.

    ``shown`` has the newest impressions first, among equals the smallest advertiser.
    """
    _, second, _, arrival, _ = one
    if second is not None:
        for _, then, advertiser, arrived, _ in shown:
            if then <= second and abs(arrived - arrival) <= ARRIVAL_SECONDS * 1_000_000:
                return advertiser, second - then
    return None, None


def _session(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new messages and report the clicks whose match is new."""
    known: dict[int, Message] = {}
    old: set[int] = set()
    if state.exists:
        *columns, forgotten = state.get
        known = {m: tuple(rest) for m, *rest in zip(*columns)}
        old = set(forgotten)

    def matches() -> dict[int, tuple]:
        shown = sorted((m for m in known.values() if not m[0] and m[1] is not None), key=lambda m: (-m[1], m[2]))
        return {name: _best(m, shown) for name, m in known.items() if m[0]}

    before = matches()
    for batch in batches:
        for event in map(json.loads, batch["event"]):
            message, clicked, second, advertiser, arrival, written = event.values()
            if message in old:
                continue
            if message in known:
                arrival = min(arrival, known[message][3])
            known[message] = (clicked, second, advertiser, arrival, written)
    after = matches()

    # Nothing that arrives from now on can match what is older than this.
    limit = state.getCurrentWatermarkMs() * 1000 - ARRIVAL_SECONDS * 1_000_000
    old.update(m for m, own in known.items() if own[3] < limit)
    rows = [(key[0], m, known[m][4], *match) for m, match in after.items() if before.get(m) != match]
    known = {m: own for m, own in known.items() if m not in old}
    columns = [list(c) for c in zip(*((m, *own) for m, own in known.items()))] or [[]] * (len(STATE_FIELDS) - 1)
    state.update((*columns, sorted(old)))
    if known:
        first = min(own[3] for own in known.values()) // 1000 + ARRIVAL_SECONDS * 1000
        state.setTimeoutTimestamp(max(first, state.getCurrentWatermarkMs()) + 1)
    if rows:
        yield pd.DataFrame({"report": [json.dumps(dict(zip(MATCH_SCHEMA.names, row))) for row in rows]})


def matched_clicks(stream: DataFrame) -> DataFrame:
    """``[sessionid, message, click_time, advertisersid, seconds_to_click]``: reports of a stream of messages.

    ``stream`` has ``value`` and ``rec_ts``.  A click goes to the latest
    impression of its session that is not after it and arrived within
    ``ARRIVAL_SECONDS`` of it, whichever came first; the smallest advertiser
    wins a tie.  The last two columns are NULL while nothing matches.  Messages
    with the same text are one message, with its earliest arrival.  The order of
    arrival does not matter.
    """
    timed = (stream.where("value is not null").withWatermark("rec_ts", PARTITION_DELAY)
             .select(F.col("value").alias("line"), "rec_ts", F.xxhash64("value").alias("message")))
    typed = raw_log.cast_log_columns(timed, keep=("message", "rec_ts")).where(impression() | click())
    second = F.expr("timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', to_timestamp_ntz(_second))")
    event = F.struct("message", click().alias("clicked"), second.alias("second"), "advertisersid",
                     F.unix_micros("rec_ts").alias("arrival"), "requestdate")
    rows = (typed.withColumn("_second", request_second())
            .select("sessionid", F.to_json(event, {"ignoreNullFields": "false"}).alias("event"), "rec_ts"))
    reports = rows.groupBy("sessionid").applyInPandasWithState(
        _session, "report string", STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)
    return reports.select(F.from_json("report", MATCH_SCHEMA).alias("r")).select("r.*")


def start_matches(reports: DataFrame, out_path: str, checkpoint_path: str,
                  trigger_interval: str = TRIGGER_INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Keep all reports in ``out_path``, a batch that is repeated after a stop only once.

    Old messages are forgotten while new ones are taken in.  Spark would also
    run a micro-batch without messages for it after each one with messages, at
    nearly the same cost and with nothing to report, so that is switched off.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch").parquet(out_path))

    writer = (reports.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger_interval)
    # The query takes over the session's settings as it starts.
    conf = reports.sparkSession.conf
    before = conf.get(NO_DATA_BATCHES)
    conf.set(NO_DATA_BATCHES, "false")
    try:
        return writer.start()
    finally:
        conf.set(NO_DATA_BATCHES, before)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """``[sessionid, click_time, advertisersid, seconds_to_click]``: the newest report of every click."""
    reports = read_output(spark, path, StructType([*MATCH_SCHEMA.fields, StructField("_batch", LongType())]))
    newest = F.max_by(F.struct("click_time", "advertisersid", "seconds_to_click"), "_batch").alias("m")
    return (reports.groupBy("sessionid", "message").agg(newest)
            .select("sessionid", "m.click_time", "m.advertisersid", "m.seconds_to_click"))
