"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tables import broadcast_up_to, saved

BROADCAST_ROWS = 1_000_000


def smallest_reachable(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every id in links (a, b).

    Each round every node moves to its smallest neighbour, if that is smaller than
    itself, and the links are drawn anew between the nodes that are left. At least
    half of the nodes that still have links go each round.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = saved(both.filter("a <> b").distinct(), "components-links")
    members = both.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    while not edges.isEmpty():
        moves = saved(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "components-moves")
        moves = broadcast_up_to(moves, BROADCAST_ROWS)
        members = members.join(moves.toDF("component", "to"), "component", "left").select(
            "id", F.coalesce("to", "component").alias("component")
        )
        edges = saved(
            edges.join(moves.toDF("a", "to_a"), "a")
            .join(moves.toDF("b", "to_b"), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .filter("a <> b")
            .distinct(),
            "components-links",
        )
    return saved(members, "components-members")
