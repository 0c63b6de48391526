"""Identity resolution: group visitor keys into households by shared IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from watchlake.operators.components import connected_components
from watchlake.operators.frames import lookup_join, filter_not_null
from watchlake.scratch import materialize

# An IP address with more visitor keys than this is treated as a gateway and excluded from matching.
GATEWAY_LIMIT = 20


def resolve_identities(
    raw_events: DataFrame, gateway_limit: int = GATEWAY_LIMIT
) -> DataFrame:
    """Return each visitor key with the minimum key (`group_id`) and size of its connected component."""
    identified_events = filter_not_null(raw_events, "visitor_key").select(
        col("visitor_key").alias("visitor_id"), "ip"
    )
    visitor_ips = materialize(identified_events.distinct(), "sightings")
    # Linking each key to the minimum key for its IP yields the same components as linking every pair.
    by_ip = visitor_ips.where(col("ip") != "").groupBy("ip")
    anchors = by_ip.agg(F.min("visitor_id").alias("anchor"), count("*").alias("keys"))
    edges = lookup_join(
        visitor_ips, anchors.where(col("keys").between(2, gateway_limit)), "ip", "inner"
    )

    members = connected_components(edges.select("visitor_id", "anchor")).toDF(
        "visitor_id", "component"
    )
    groups = members.groupBy("component").agg(
        F.min("visitor_id").alias("group_id"), count("*").alias("group_size")
    )
    households = lookup_join(members, groups, "component")
    all_visitors = (
        visitor_ips.select("visitor_id")
        .distinct()
        .join(households, "visitor_id", "left")
    )
    return all_visitors.select(
        "visitor_id",
        coalesce("group_id", "visitor_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
