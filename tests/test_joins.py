"""Lookup joins: the same rows whichever way they run, and no task with a whole hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.operators import joins


def test_lookup_without_broadcast_splits_the_hot_key(spark, monkeypatch):
    hot = F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 8, F.col("id").cast("string"))
    rows = spark.range(4000).select("id", hot.alias("app"))
    table = spark.createDataFrame([("hot", "Hot"), ("8", "Eight"), ("none", "None")], "app string, name string")
    want = sorted(joins.join_lookup(rows, table, "app").collect(), key=lambda r: r.id)
    monkeypatch.setattr(joins, "is_small", lambda side: False)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = joins.join_lookup(rows, table, "app")
        assert sorted(joined.collect(), key=lambda r: r.id) == want
        tasks = joined.where("app = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 1 and max(r["count"] for r in tasks) < 3200
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
