"""Device farms: devices that keep appearing together on the same networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import has_device_id, primary_user_id
from adpulse.operators.graph import connected_components, core_numbers
from adpulse.session import saved

# Devices sort before networks, so the smallest vertex of a farm is a device.
DEVICE, NETWORK = "d", "n"
LEAST_CORE = 2


def network() -> Column:
    """The address without its last part; NULL for text without a full stop."""
    return F.when(F.contains("ip", F.lit(".")), F.regexp_extract("ip", r"(?s)\A(.*)\.", 1))


def device_farms(log: DataFrame) -> DataFrame:
    """``[farm, kind, member, core]``: devices and networks that are densely linked.

    A device (its primary ID) is linked to each network that it was seen on.
    Members have a core of 2 or more, see :func:`core_numbers`; ``farm`` is the
    smallest device that a member is linked to, directly or over others.
    """
    seen = (log.where(has_device_id() & F.col("ip").isNotNull())
            .select(primary_user_id().alias("device"), network().alias("network"))
            .where("device is not null and network is not null"))
    links = saved(seen.distinct().select(F.concat(F.lit(DEVICE), "device").alias("src"),
                                         F.concat(F.lit(NETWORK), "network").alias("dst")), "sightings")
    cores = saved(core_numbers(links, LEAST_CORE), "farm-cores")
    members = cores.select("id")
    inside = (links.join(members.withColumnRenamed("id", "src"), "src", "left_semi")
              .join(members.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    rest = F.expr("substring(id, 2)")
    return (cores.join(connected_components(inside), "id")
            .select(F.expr("substring(component, 2)").alias("farm"),
                    F.when(F.col("id").startswith(DEVICE), "device").otherwise("network").alias("kind"),
                    rest.alias("member"), F.col("core").cast("int").alias("core")))
