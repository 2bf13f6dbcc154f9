"""Handset groups: OAIDs linked through a shared IMEI or Android ID.

Connected components of the graph of OAIDs and identifier values, however long
its chains are.  An identifier shared by many OAIDs is reduced before rows
move, and no pairs of OAIDs are ever emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcohort.functions.identifiers import usable
from adcohort.operators.components import connected_components
from adcohort.operators.decode import ANDROID
from adcohort.session import materialize


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct (oaid, identifier) links of valid Android messages."""
    android = events.filter((F.col("os") == ANDROID) & F.col("oaid").isNotNull()
                            & (F.col("oaid") != ""))
    links = F.array(
        F.when(usable(F.col("imei")).isNotNull(), F.concat(F.lit("imei:"), F.col("imei"))),
        F.when(usable(F.col("androidid")).isNotNull(),
               F.concat(F.lit("androidid:"), F.col("androidid"))))
    return (android.select("oaid", F.explode(links).alias("ident"))
            .filter(F.col("ident").isNotNull()).distinct())


def identity_components(events: DataFrame) -> DataFrame:
    """One row per OAID with the least OAID of its group and the group size."""
    nodes = (events.filter((F.col("os") == ANDROID) & F.col("oaid").isNotNull()
                           & (F.col("oaid") != ""))
             .select("oaid").distinct())
    groups = connected_components(identity_edges(events), "oaid", "ident")
    labels = materialize(nodes.join(groups.withColumnRenamed("node", "oaid"), "oaid", "left")
                         .select("oaid", F.coalesce("component", "oaid").alias("group")))
    sizes = labels.groupBy("group").agg(F.min("oaid").alias("component"),
                                        F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "group").select("oaid", "component", "size")
