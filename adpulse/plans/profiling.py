"""Tagging and profile jobs: event tags, business areas and per-user profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.ids import has_device_id
from adpulse.operators import audience, geo, identity, keyword_sets as shared_keywords, nearest, profiles, reports, tags
from adpulse.plans.ingest import ingest_text
from adpulse.plans.reports import app_dictionary, published_app_dictionary
from adpulse.sources.dictionaries import read_app_catalog_text, read_stopwords_text, scan_app_dict, scan_stopwords
from adpulse.schema import USER_ID_COLUMNS
from adpulse.session import saved
from adpulse.sources.tables import read_ad_log, read_table


@dataclass
class ProfileInputs:
    """Everything a profile job reads, as lazy DataFrames."""

    events: DataFrame              # identified events: user_id, generator inputs, _dict_name, geohash
    stopwords: DataFrame           # [word]
    areas: geo.CellAreas | None    # [geohash, areas] per cell, with its size bound


def stopword_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_stopwords(read_table(spark, tables_dir, "stop_words"))


def extracted_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.extract_business_areas(read_table(spark, tables_dir, "geocode_responses"))


def area_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "area_cache").select("geohash", "areas")


def areas_by_cell(spark: SparkSession, tables_dir: str, cache: DataFrame | None = None) -> geo.CellAreas:
    cache = area_cache(spark, tables_dir) if cache is None else cache
    return geo.cell_areas(cache, extracted_answers(spark, tables_dir))


def profile_inputs(spark: SparkSession, tables_dir: str, dictionary: DataFrame,
                   with_areas: bool = True, cache: DataFrame | None = None,
                   keep: tuple[str, ...] = ()) -> ProfileInputs:
    """Identified events with dictionary names and map cells, stop words and cell areas.

    The log is read once: the ID columns, the generator inputs, the
    coordinates and the log columns to ``keep`` come from one pruned scan.
    """
    events = _named_events(read_ad_log(spark, tables_dir), dictionary, with_areas, keep)
    areas = areas_by_cell(spark, tables_dir, cache) if with_areas else None
    return ProfileInputs(events, stopword_set(spark, tables_dir), areas)


def _named_events(log: DataFrame, dictionary: DataFrame, with_areas: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    needed = tags.generator_inputs(tags.DEFAULT_GENERATORS, keywords=True)
    needed = [c for c in needed if c != tags.DICT_NAME_COL]
    coords = ["long", "lat"] if with_areas else []
    events = identity.identified_events(log).select("user_id", *needed, *coords, *keep)
    if with_areas:
        events = geo.with_cells(events)
    return tags.with_dictionary_names(events, dictionary)


def _one_tag(spark: SparkSession, tables_dir: str, generator: tags.TagGenerator) -> DataFrame:
    return tags.single_generator_tags(read_ad_log(spark, tables_dir), ["sessionid"], generator)


def tag_ad_slot_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_tag(spark, tables_dir, tags.AD_SLOT_TYPE)


def tag_ad_slot_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_tag(spark, tables_dir, tags.AD_SLOT_NAME)


def tag_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_tag(spark, tables_dir, tags.CHANNEL)


def tag_device_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_tag(spark, tables_dir, tags.DEVICE_OS)


def tag_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_tag(spark, tables_dir, tags.NETWORK)


def tag_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_tag(spark, tables_dir, tags.CARRIER)


def tag_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_ad_log(spark, tables_dir).select("sessionid", "appid", "appname")
    named = tags.with_dictionary_names(log, app_dictionary(spark, tables_dir))
    return tags.single_generator_tags(named, ["sessionid"], tags.APP)


def tag_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.event_tags(read_ad_log(spark, tables_dir), ["sessionid"], None,
                           generators=tags.LOCATION_GENERATORS, keywords=False)


def tag_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.keyword_tags(read_ad_log(spark, tables_dir).select("sessionid", "keywords"),
                             ["sessionid"], stopword_set(spark, tables_dir))


def keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword occurrences per day and app, to choose keywords for targeting."""
    return reports.keyword_report(read_ad_log(spark, tables_dir), app_dictionary(spark, tables_dir),
                                  stopword_set(spark, tables_dir))


def drop_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.keyword_words(read_ad_log(spark, tables_dir).select("sessionid", "keywords"),
                              ["sessionid"], stopword_set(spark, tables_dir))


def filter_geo_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.filter_geo_bbox(read_ad_log(spark, tables_dir))


def assign_geo_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.assign_geo_cells(geo.filter_geo_bbox(read_ad_log(spark, tables_dir)))


def lookup_business_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.lookup_business_areas(assign_geo_cells(spark, tables_dir), area_cache(spark, tables_dir))


def extract_business_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracted_answers(spark, tables_dir)


def area_cache_missing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.area_cache_missing_cells(assign_geo_cells(spark, tables_dir), area_cache(spark, tables_dir))


def refreshed_area_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refreshed cache as a lazy DataFrame (not yet written)."""
    return geo.refresh_area_cache(assign_geo_cells(spark, tables_dir), area_cache(spark, tables_dir),
                                  extracted_answers(spark, tables_dir))


def tag_business_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = assign_geo_cells(spark, tables_dir)
    return geo.business_area_tags(cells, areas_by_cell(spark, tables_dir), ["sessionid"])


def event_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = profile_inputs(spark, tables_dir, app_dictionary(spark, tables_dir))
    return profiles.event_tag_rows(inp.events, inp.stopwords, inp.areas)


def _profiles_of(inp: ProfileInputs) -> DataFrame:
    return profiles.user_profiles(inp.events, inp.stopwords, inp.areas)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profiles_of(profile_inputs(spark, tables_dir, app_dictionary(spark, tables_dir)))


def user_profiles_no_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profiles_of(profile_inputs(spark, tables_dir, app_dictionary(spark, tables_dir),
                                       with_areas=False))


def user_profiles_published_dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles without areas, app names resolved from the published app-name store."""
    return _profiles_of(profile_inputs(spark, tables_dir, published_app_dictionary(spark, tables_dir),
                                       with_areas=False))


def text_file_profile_job(spark: SparkSession, log_path: str, catalog: str, stopwords: str, store: str) -> DataFrame:
    """Profiles without areas from plain text files: the raw log, the app catalog and the stop words.

    The typed log and the rejected lines are written to new folders under
    ``store``; folders that exist are an error.
    """
    typed, _ = ingest_text(spark, log_path, store)
    dictionary = scan_app_dict(read_app_catalog_text(spark, catalog))
    events = _named_events(spark.read.parquet(typed), dictionary, with_areas=False)
    return _profiles_of(ProfileInputs(events, scan_stopwords(read_stopwords_text(spark, stopwords)), None))


def keyword_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of keywords that many users share, to target related keywords together."""
    return shared_keywords.keyword_sets(read_ad_log(spark, tables_dir), stopword_set(spark, tables_dir))


def nearest_business_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The areas of the nearest cell that has some, for used cells without any."""
    used = saved(geo.used_cells(assign_geo_cells(spark, tables_dir)), "used-cells")
    known = geo.refresh_area_cache(used, area_cache(spark, tables_dir), extracted_answers(spark, tables_dir))
    return nearest.nearest_areas(used, known)


def lookalike_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who have not clicked but whose tags resemble those of users who have."""
    return audience.lookalike_audience(saved(user_profiles(spark, tables_dir), "profiles"),
                                       audience.clicking_users(read_ad_log(spark, tables_dir)))


def profile_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's stored daily profiles merged into one, with days seen and the last one."""
    return profiles.profile_history(read_table(spark, tables_dir, "profile_store"))


def serialize_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.serialize_profiles(user_profiles(spark, tables_dir))


def preview_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty packed profiles with the smallest user ids.

    The twenty users are chosen from the events first, and only their events
    are tagged and packed (every identified user has a profile).
    """
    inp = profile_inputs(spark, tables_dir, app_dictionary(spark, tables_dir))
    chosen = profiles.smallest_keys(inp.events, "user_id", profiles.PREVIEW_ROWS)
    events = inp.events.join(F.broadcast(chosen), "user_id", "left_semi")
    packed = profiles.serialize_profiles(profiles.user_profiles(events, inp.stopwords, inp.areas))
    return packed.orderBy("user_id")


def primary_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.primary_user_id(read_ad_log(spark, tables_dir))


def all_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.all_user_ids(read_ad_log(spark, tables_dir))


def identity_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identity_vertices(read_ad_log(spark, tables_dir))


def identity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identity_edges(read_ad_log(spark, tables_dir))


def filter_has_device_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[sessionid, *id columns]`` of rows where some device ID column is not empty.

    This is the literal test that reaches the Parquet scan; rows whose only
    IDs are white space pass it and are dropped later by the blank test.
    """
    return read_ad_log(spark, tables_dir).where(has_device_id()).select("sessionid", *USER_ID_COLUMNS)
