"""A recorded topic, kept as one table, laid out as archived topic files for a replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.streaming.topic import RECORDS_PER_PARTITION


def with_positions(records: DataFrame) -> DataFrame:
    """Add ``_pos``, the position of a record counted from the first one kept of its
    topic partition, and ``_n``, the number of records of that partition."""
    first = records.groupBy("part_no").agg(F.min("rec_offset").alias("_first"),
                                           F.count(F.lit(1)).alias("_n"))
    # One row per topic partition.
    return (records.join(F.broadcast(first), "part_no")
            .withColumn("_pos", F.col("rec_offset") - F.col("_first")))


def publish(positioned: DataFrame, folder: str, per_partition: int = RECORDS_PER_PARTITION) -> None:
    """Append records to ``folder``, at most ``per_partition`` of any topic partition in a file.

    One job writes all files: records of the same stretch of positions meet in
    one task and go to one file.
    """
    chunk = F.floor(F.col("_pos") / F.lit(per_partition))
    (positioned.withColumn("chunk", chunk)
     .select("part_no", "rec_offset", "rec_key", "value", "rec_ts", "chunk")
     .repartition("chunk").sortWithinPartitions("chunk", "part_no", "rec_offset")
     .write.mode("append").partitionBy("chunk").parquet(folder))
