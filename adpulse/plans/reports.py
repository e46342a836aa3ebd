"""Report jobs: measures and counts per location and per app."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.operators import attribution, auctions, click_model, measures, paths, reports, summaries, visits
from adpulse.session import new_work_dir, saved
from adpulse.sinks.stores import store_days
from adpulse.sources.dictionaries import scan_app_dict
from adpulse.sources.tables import read_ad_log, read_output, read_table


def app_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app dictionary parsed from the catalog file (latest line wins)."""
    return scan_app_dict(read_table(spark, tables_dir, "app_catalog"))


def published_app_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published app-name store as it is (one row per app id)."""
    return read_table(spark, tables_dir, "app_name_store").select("appid", "appname")


def request_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.request_measures(read_ad_log(spark, tables_dir))


def delivery_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.delivery_measures(read_ad_log(spark, tables_dir))


def bid_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.bid_measures(read_ad_log(spark, tables_dir))


def count_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_by_location(read_ad_log(spark, tables_dir))


def location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.location_report(read_ad_log(spark, tables_dir))


def resolve_app_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.resolve_app_name(read_ad_log(spark, tables_dir).select("sessionid", "appid", "appname"),
                                    app_dictionary(spark, tables_dir))


def app_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.app_report(read_ad_log(spark, tables_dir), app_dictionary(spark, tables_dir))


def app_report_published_dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App report resolving blank names from the published app-name store."""
    store = published_app_dictionary(spark, tables_dir)
    return reports.app_report(read_ad_log(spark, tables_dir), store)


def approx_users_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_users_by_location(read_ad_log(spark, tables_dir))


def approx_users_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_users_by_app(read_ad_log(spark, tables_dir),
                                       app_dictionary(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_active_users(read_ad_log(spark, tables_dir))


def click_attribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, the clicks they led to and the click rate per advertiser."""
    return attribution.click_attribution(read_ad_log(spark, tables_dir))


def scan_log_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log, also exposed to SQL as the temporary view ``log``."""
    log = read_ad_log(spark, tables_dir)
    log.createOrReplaceTempView("log")
    return spark.table("log")


def user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, separated by half an hour without an event."""
    return visits.user_visits(read_ad_log(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each first day return on each later day."""
    return visits.user_retention(read_ad_log(spark, tables_dir))


def _stored(spark: SparkSession, rows: DataFrame, store: str | None, schema: str) -> DataFrame:
    """All days of a store after ``rows``' days went in; without a store it is a new one."""
    path = store or new_work_dir(spark, "daily")
    store_days(rows, path)
    return read_output(spark, path, StructType.fromDDL(schema))


def new_reach_by_day(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Users that each advertiser reached per day, and how many of them for the first time.

    The log's days are summarised into ``store``; the report covers all days
    there, so a further day needs no earlier log.
    """
    rows = summaries.reach_summaries(read_ad_log(spark, tables_dir))
    return summaries.new_reach(_stored(spark, rows, store, summaries.REACH_SUMMARY))


def bid_price_quantiles(spark: SparkSession, tables_dir: str, store: str | None = None,
                        first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Low, middle and high bid prices per app, over all stored days or from one day to another.

    The log's days are summarised into ``store`` first.
    """
    rows = summaries.price_summaries(read_ad_log(spark, tables_dir), app_dictionary(spark, tables_dir))
    days = _stored(spark, rows, store, summaries.PRICE_SUMMARY)
    if first_day:
        days = days.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day:
        days = days.where(F.col("day") <= F.lit(last_day).cast("date"))
    return summaries.price_quantiles(days)


def bid_landscape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a bid at each price is to win, per ad platform."""
    return auctions.bid_landscape(read_ad_log(spark, tables_dir))


def path_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit for clicks, shared by all advertisers a user saw on the way."""
    return paths.path_attribution(read_ad_log(spark, tables_dir))


def click_prediction(spark: SparkSession, tables_dir: str, day: str = "2026-06-07",
                     model: str | None = None) -> DataFrame:
    """How likely each impression since ``day`` is to be clicked, learned from the days before.

    The model is written to the new folder ``model``; :func:`score_clicks` uses it again.
    """
    shown = saved(click_model.impressions(read_ad_log(spark, tables_dir), day), "impressions")
    return click_model.predict_clicks(shown, click_model.learn_clicks(shown, day, model), day)


def score_clicks(spark: SparkSession, tables_dir: str, day: str, model: str) -> DataFrame:
    """The same for impressions since ``day`` by a stored model, without learning."""
    return click_model.predict_clicks(click_model.impressions(read_ad_log(spark, tables_dir), day),
                                      PipelineModel.load(model), day)
