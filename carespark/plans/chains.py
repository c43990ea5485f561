"""Readmission chains: runs of unplanned acute stays, each readmitting the previous one.

A stay links to every stay of the same patient admitted at its next
unplanned admission instant, when that lies within the readmission window
after discharge.  Chains are the connected components of these links.  The
graph has one node per stay and one per linked admission instant; each stay
touches at most its own admission instant and its readmission instant, so
edges grow linearly with stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.config import DEFAULT, Settings
from carespark.operators.graph import connected_components
from carespark.operators.ranking import running_sums
from carespark.plans.stays import unplanned_acute


def _instant_node(patient: str, at: str):
    return F.concat(F.lit("i:"), F.col(patient), F.lit("|"), F.col(at).cast("string"))


def readmission_chains(
    stays_with_next: DataFrame,
    store: Callable[[DataFrame, str], DataFrame],
    settings: Settings = DEFAULT,
) -> DataFrame:
    """(encounter_id, patient_id, chain_id, chain_size, position) per distinct stay."""
    window = F.expr(f"INTERVAL {int(settings.readmission_window_days)} DAYS")
    stays = store(unplanned_acute(stays_with_next).dropDuplicates(["encounter_id"]), "chain_stays")
    node = F.concat(F.lit("s:"), F.col("encounter_id"))
    linked = stays.where(
        F.col("patient_id").isNotNull()
        & F.col("next_unplanned_admitted_at").isNotNull()
        & (F.col("next_unplanned_admitted_at") <= F.col("discharged_at") + window)
    )
    targets = linked.select("patient_id", F.col("next_unplanned_admitted_at").alias("admitted_at")).distinct()
    link_edges = linked.select(node.alias("src"), _instant_node("patient_id", "next_unplanned_admitted_at").alias("dst"))
    member_edges = stays.join(targets, ["patient_id", "admitted_at"], "left_semi").select(
        node.alias("src"), _instant_node("patient_id", "admitted_at").alias("dst")
    )
    components = connected_components(link_edges.unionByName(member_edges), store)

    grouped = store(
        stays.select(node.alias("node"), "encounter_id", "patient_id", "admitted_at")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .drop("node"),
        "chain_members",
    )
    heads = grouped.groupBy("component").agg(
        F.min(F.struct("admitted_at", "encounter_id"))["encounter_id"].alias("chain_id")
    )
    members = store(grouped.join(heads, "component").drop("component"), "chain_members")
    sizes = members.groupBy("chain_id").agg(F.count(F.lit(1)).alias("chain_size"))
    per_instant = members.groupBy("chain_id", "admitted_at").agg(F.count(F.lit(1)).alias("n"))
    earlier = running_sums(per_instant, ["chain_id"], [F.col("admitted_at").asc()], {"upto": F.col("n")})
    positions = earlier.select("chain_id", "admitted_at", (F.col("upto") - F.col("n") + 1).alias("position"))
    return (
        members.join(sizes, "chain_id")
        .join(positions, ["chain_id", "admitted_at"])
        .select(
            "encounter_id",
            "patient_id",
            "chain_id",
            F.col("chain_size").cast("long").alias("chain_size"),
            F.col("position").cast("long").alias("position"),
        )
    )
