"""Store jobs: the daily profile store, the published app-name store and the area cache.

Profile jobs update the store folder given as ``store`` in place and create it
when it is missing.  Without one they leave the input untouched: the table
``profile_store`` is copied into a new store folder, which the job then updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.dates import request_day
from adpulse.operators import profiles
from adpulse.plans import people, profiling
from adpulse.plans.reports import app_dictionary, published_app_dictionary
from adpulse.session import new_work_dir
from adpulse.sinks import stores
from adpulse.sources.tables import read_table

PROFILE_DAY = "20260602"


def _store_path(spark: SparkSession, tables_dir: str, store: str | None) -> str:
    """``store``, or a new day-partitioned copy of the table ``profile_store``."""
    if store is not None:
        return store
    path = new_work_dir(spark, "profile-store")
    existing = read_table(spark, tables_dir, "profile_store").select("user_id", "tags", "day")
    existing.write.partitionBy("day").parquet(path)
    return path


def upsert_daily_profiles(spark: SparkSession, tables_dir: str, day: str = PROFILE_DAY,
                          store: str | None = None) -> DataFrame:
    """Merge the packed user profiles into the profile store as those of ``day``."""
    packed = profiling.serialize_profiles(spark, tables_dir)
    return stores.upsert_daily_profiles(spark, _store_path(spark, tables_dir, store), packed, day)


def refresh_area_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the area cache from stored answers and write it as a new snapshot."""
    path = new_work_dir(spark, "area-cache")
    stores.write_snapshot(profiling.refreshed_area_cache(spark, tables_dir), path)
    return spark.read.parquet(path)


def daily_profile_job(spark: SparkSession, tables_dir: str, day: str = PROFILE_DAY,
                      store: str | None = None) -> DataFrame:
    """Refresh and save the area cache, profile every user with it and merge the day into the store."""
    cache = refresh_area_cache(spark, tables_dir)
    inp = profiling.profile_inputs(spark, tables_dir, app_dictionary(spark, tables_dir), cache=cache)
    packed = profiles.serialize_profiles(profiles.user_profiles(inp.events, inp.stopwords, inp.areas))
    return stores.upsert_daily_profiles(spark, _store_path(spark, tables_dir, store), packed, day)


def profile_backfill_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Profile every day of the log from that day's events and store it under that day.

    All days are profiled in one pass over the log.  Events without a valid
    date are left out; a second run changes nothing.
    """
    inp = profiling.profile_inputs(spark, tables_dir, app_dictionary(spark, tables_dir),
                                   keep=("requestdate",))
    day = F.date_format(request_day(), "yyyyMMdd")
    events = (inp.events.withColumn("_owner", F.struct("user_id", day.alias("day")))
              .where(F.col("_owner.day").isNotNull()))
    by_day = profiles.user_profiles(events, inp.stopwords, inp.areas, key="_owner", together=True)
    packed = profiles.serialize_profiles(by_day, key="_owner").select("_owner.*", "tags")
    return stores.upsert_profiles(spark, _store_path(spark, tables_dir, store), packed)


def unified_profile_upsert(spark: SparkSession, tables_dir: str, day: str = PROFILE_DAY,
                           store: str | None = None) -> DataFrame:
    """Store the day's packed person profiles, keyed by component label."""
    packed = people.packed_people(spark, tables_dir).withColumnRenamed("component", "user_id")
    return stores.upsert_daily_profiles(spark, _store_path(spark, tables_dir, store), packed, day)


def upsert_app_dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary load job: publish the parsed catalog into a new app-name store snapshot."""
    merged = stores.upsert_app_dict(published_app_dictionary(spark, tables_dir),
                                    app_dictionary(spark, tables_dir))
    path = new_work_dir(spark, "app-name-store")
    stores.write_snapshot(merged, path)
    return spark.read.parquet(path)
