"""Identity jobs: device IDs seen together become one person with one merged profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import attribution, farms, graph, identity, profiles
from adpulse.plans import profiling
from adpulse.plans.profiling import user_profiles
from adpulse.plans.reports import app_dictionary
from adpulse.sources.tables import read_ad_log

# Components shown by the unified profile job.
PREVIEW_PEOPLE = 20


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[id, component]`` over the identity graph of the whole log."""
    edges = identity.identity_edges(read_ad_log(spark, tables_dir))
    return graph.connected_components(edges)


def attach_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.attach_component(user_profiles(spark, tables_dir),
                                  connected_components(spark, tables_dir), "user_id")


def unified_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.unified_profiles(user_profiles(spark, tables_dir),
                                     connected_components(spark, tables_dir))


def component_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.component_members(connected_components(spark, tables_dir))


def reach_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people each advertiser reached, by the number of times they saw its ads."""
    return attribution.reach_frequency(read_ad_log(spark, tables_dir),
                                       connected_components(spark, tables_dir))


def packed_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[component, tags]``: each person's merged profile, packed."""
    return profiles.serialize_profiles(unified_profiles(spark, tables_dir), key="component")


def unified_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve identities, merge tags per person and show the first twenty people.

    Components are computed over the whole log; then the twenty smallest
    labels are chosen and only their members' events are tagged, merged and
    packed.
    """
    comps = connected_components(spark, tables_dir)
    chosen = profiles.smallest_keys(comps, "component", PREVIEW_PEOPLE)
    members = comps.join(F.broadcast(chosen), "component", "left_semi")
    inp = profiling.profile_inputs(spark, tables_dir, app_dictionary(spark, tables_dir))
    events = profiles.restrict_to(inp.events, members.select(F.col("id").alias("user_id")), "user_id")
    merged = profiles.unified_profiles(profiles.user_profiles(events, inp.stopwords, inp.areas), members)
    return profiles.serialize_profiles(merged, key="component").orderBy("component")


def device_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of devices that keep appearing on the same networks."""
    return farms.device_farms(read_ad_log(spark, tables_dir))
