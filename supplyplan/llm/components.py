"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from supplyplan.llm.scratch import Scratch


def connect(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root`` (equal for nodes of one component) of every linked node.

    ``links`` holds pairs ``a``, ``b`` of longs in either order. Each round
    moves every node onto the neighbour that a fresh random order ranks
    lowest and contracts the links, which keeps a constant share of the nodes
    at most, so a path of n nodes takes O(log n) rounds. Neighbours are
    reduced to their minimum before the shuffle, so hubs are no burden.
    """
    links = scratch.write(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                          .distinct(), "links-0")
    moves, turn = [], 0
    while True:
        rank = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), node.alias("node"))
        both = links.select("a", "b").union(links.select("b", "a"))
        move = scratch.write(both.groupBy(F.col("a").alias("node")).agg(F.min(rank(F.col("b"))).alias("best"))
                             .select("node", F.least("best", rank(F.col("node")))["node"].alias("to")), f"moves-{turn}")
        moves.append(move)
        left = Observation()
        contracted = (links.join(move.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
                      .join(move.select(F.col("node").alias("b"), F.col("to").alias("d")), "b").filter("c <> d")
                      .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct())
        links = scratch.write(contracted.observe(left, F.count(F.lit(1)).alias("n")), f"links-{turn + 1}")
        if not left.get["n"]:
            break
        turn += 1
    roots = moves[0].select("node", F.col("to").alias("root"))
    for move in moves[1:]:
        roots = (roots.join(move.select(F.col("node").alias("root"), "to"), "root", "left")
                 .select("node", F.coalesce("to", "root").alias("root")))
    return roots
