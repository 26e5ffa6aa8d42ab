"""Connected components of a large set of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (a, b): columns id, component.

    Alternates two steps until nothing changes: each id sends its larger neighbours, then its
    smaller ones, to its smallest neighbour (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The number of links never grows, minima combine on the map side, and an id
    with very many links meets one row in the join. Ids without a link to another id are absent.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    state = None
    while True:
        new_state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = new_state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        lower = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
