"""Keyed stores kept as Parquet: daily profiles, the app-name dictionary and the area cache.

Plain Parquet has no MERGE, so an upsert is ``old rows left_anti new keys``
plus the new rows.  The merged rows are materialised with a reliable
checkpoint before anything they were read from is replaced, and a rerun with
the same input gives the same store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.session import checkpoint_dir, saved

PROFILE_STORE_SCHEMA = StructType([
    StructField("user_id", StringType(), True),
    StructField("tags", StringType(), True),
    StructField("day", StringType(), True),
])


def upsert_by_key(store: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Store rows whose key is not updated, plus every update row."""
    kept = store.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*store.columns))


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned store, ``day`` read as text; a missing store is empty."""
    try:
        df = spark.read.schema(PROFILE_STORE_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], PROFILE_STORE_SCHEMA).select("user_id", "day", "tags")
    return df.select("user_id", "day", "tags")


def write_profile_days(spark: SparkSession, path: str, day_rows: DataFrame) -> None:
    """Replace only the ``day`` partitions present in ``day_rows`` (dynamic overwrite).

    Every task writes its own files into the day folders; the rows are not
    gathered by day, since one day holds every profiled user.
    """
    checkpoint_dir(spark)
    frozen = day_rows.checkpoint()
    (frozen.select("user_id", "tags", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def upsert_profiles(spark: SparkSession, store_path: str, packed: DataFrame) -> DataFrame:
    """Merge packed profiles ``[user_id, day, tags]`` into the store at ``store_path``; return the store.

    Only the days in ``packed`` are rewritten: their rows of other users are
    kept, those of the same user are replaced.  Other days are neither read nor
    written.  A missing store is created.
    """
    packed = saved(packed.select("user_id", "day", "tags"), "packed-profiles")
    # One entry per calendar day: a list of years of days is still small.
    days = [r["day"] for r in packed.select("day").distinct().collect()]
    store = read_profile_store(spark, store_path).where(F.col("day").isin(days))
    write_profile_days(spark, store_path, upsert_by_key(store, packed, ["user_id", "day"]))
    return read_profile_store(spark, store_path)


def upsert_daily_profiles(spark: SparkSession, store_path: str, packed: DataFrame, day: str) -> DataFrame:
    """Merge one day's packed profiles ``[user_id, tags]`` into the store; return the store."""
    return upsert_profiles(spark, store_path, packed.select("user_id", F.lit(day).alias("day"), "tags"))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a store snapshot to a new folder; fails if it exists."""
    df.write.mode("errorifexists").parquet(path)


def upsert_app_dict(store: DataFrame, updates: DataFrame) -> DataFrame:
    """``[appid, appname]``: every update replaces the stored name, other ids stay."""
    return upsert_by_key(store.select("appid", "appname"), updates.select("appid", "appname"), ["appid"])


def store_days(summaries: DataFrame, path: str) -> None:
    """Put daily summaries into the store at ``path``, in place of the same days' earlier ones."""
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
