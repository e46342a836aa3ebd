"""File sinks: JSON lines in key directories and one-line-per-group report text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.functions.text import double_text
from adpulse.schema import MEASURES


def write_json_partitioned(df: DataFrame, path: str, keys: list[str]) -> None:
    """JSON lines in one directory level per key, in key order.

    Meant for aggregated tables (one row per key, such as location counts):
    rows are clustered by the keys so each directory gets a single file
    rather than one per writing task.  Fails if ``path`` exists.
    """
    df.repartition(*keys).write.mode("errorifexists").partitionBy(*keys).json(path)


def read_json_partitioned(spark: SparkSession, path: str, value_schema: StructType,
                          keys: list[str]) -> DataFrame:
    """Read back a key-partitioned JSON folder with the keys as strings.

    Directory values are taken as text (no type inference), and an empty key
    value, which directories store as the default partition, reads as ``''``.
    """
    schema = StructType(list(value_schema.fields) + [StructField(k, StringType(), True) for k in keys])
    df = spark.read.schema(schema).json(path)
    return df.select(*[F.coalesce(F.col(k), F.lit("")).alias(k) for k in keys],
                     *[f.name for f in value_schema.fields])


def _measure_texts() -> list[Column]:
    return [double_text(F.col(m)) for m in MEASURES]


def location_report_lines(report: DataFrame) -> DataFrame:
    """``[line]``: ``(province,city)`` then the nine measures printed as doubles."""
    key = F.concat(F.lit("("), F.coalesce(F.col("provincename"), F.lit("null")), F.lit(","),
                   F.coalesce(F.col("cityname"), F.lit("null")), F.lit(")"))
    return report.select(F.concat_ws(",", key, *_measure_texts()).alias("line"))


def app_report_lines(report: DataFrame) -> DataFrame:
    """``[line]``: the app name then the nine measures printed as doubles."""
    name = F.coalesce(F.col("appname"), F.lit("null"))
    return report.select(F.concat_ws(",", name, *_measure_texts()).alias("line"))


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a ``[line]`` DataFrame as text files; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))
