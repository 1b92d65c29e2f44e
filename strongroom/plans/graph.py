"""Iterative graph jobs as joins: shortest-path closure and connected components.

Each round is a join and an anti join (or an aggregate) over edge tables; the
loop stops when a round adds nothing, which is one scalar count per round. The
plan of every round is cut with ``DataFrame.checkpoint`` (written to the shared
checkpoint folder) so lineage and planning time stay flat however many rounds
run, and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.plans.skew import hot_key_join
from strongroom.plans.stored import stored


def _cut(df: DataFrame, checkpoint: bool) -> DataFrame:
    return df.checkpoint(eager=True) if checkpoint else df.cache()


def transitive_closure(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """``(src, dst, hops)`` for every pair joined by a path of one or more edges.

    Breadth-first: round ``n`` extends the pairs first found in round ``n - 1``
    by one edge and keeps only pairs not seen before, so each pair carries its
    shortest path length.
    """
    edges = _cut(edges.select("src", "dst").distinct(), checkpoint)
    closure = _cut(edges.withColumn("hops", F.lit(1)), checkpoint)
    frontier = closure
    hops = 1
    while True:
        step = (frontier.select("src", F.col("dst").alias("mid"))
                .join(edges.select(F.col("src").alias("mid"), "dst"), "mid", "inner")
                .select("src", "dst").distinct())
        new = step.join(closure.select("src", "dst"), ["src", "dst"], "left_anti")
        hops += 1
        new = _cut(new.withColumn("hops", F.lit(hops)), checkpoint)
        if new.isEmpty():
            break
        closure = closure.unionByName(new)
        frontier = new
    return closure


def earliest_arrivals(steps: DataFrame, start: str, since: str) -> DataFrame:
    """``(node, at)``: when something that leaves ``start`` at time ``since`` first reaches each node.

    ``steps`` holds ``(src, dst, at)``: what is in ``src`` at that time gets to
    ``dst``. Each round follows the steps out of the nodes that the last one reached,
    or reached earlier than known, and ends when there are none.
    """
    since_then = F.lit(since).cast("timestamp_ntz")
    steps = stored(steps.select("src", "dst", "at").where("src is not null and dst is not null and src <> dst")
                   .where(F.col("at") >= since_then).distinct(), "steps")
    reached = steps.sparkSession.range(1).select(F.lit(start).alias("node"), since_then.alias("at"))
    news = reached
    while True:
        found = (steps.join(news.select(F.col("node").alias("src"), F.col("at").alias("there")), "src").where("at >= there")
                 .groupBy(F.col("dst").alias("node")).agg(F.min("at").alias("at")))
        known = reached.withColumnRenamed("at", "known")
        news = stored(found.join(known, "node", "left").where("known is null or at < known").select("node", "at"), "news")
        if news.isEmpty():
            return reached
        reached = stored(reached.unionByName(news).groupBy("node").agg(F.min("at").alias("at")), "reached")


def bipartite_components(edges: DataFrame) -> DataFrame:
    """``(left, component)``: components of a bipartite graph, labelled by smallest left node.

    ``edges`` holds ``(left, right)`` pairs, for example customers and the
    identifiers they carry. All left nodes of a right node are linked to its
    smallest one, which keeps the edge count linear: a right node shared by a
    million left nodes is a million edges, not half a trillion pairs.
    """
    edges = edges.select("left", "right").where(F.col("left").isNotNull() & F.col("right").isNotNull())
    hubs = edges.groupBy("right").agg(F.min("left").alias("dst"))
    stars = hot_key_join(edges, hubs, "right").select(F.col("left").alias("src"), "dst")
    return connected_components(stars).select(F.col("node").alias("left"), "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``(src, dst)`` edges, labelled by smallest node.

    Each round every node moves to the neighbour (or itself) that comes first,
    and edges are rewritten between the survivors. The first round orders nodes
    by number, which folds stars around their smallest node at once; later ones
    draw a new hash order, so that on average a fixed share of the nodes
    vanishes and the rounds grow with the logarithm of the longest chain.
    Nodes are integers.
    """
    edges = stored(edges.select("src", "dst").where("src is not null and dst is not null").distinct(), "graph-edges")
    labels = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct().withColumn("label", F.col("node"))
    edges, rounds = edges.where("src <> dst"), []
    while not edges.isEmpty():
        order = (lambda c: F.col(c)) if not rounds else (lambda c, n=len(rounds): F.xxhash64(F.col(c), F.lit(n)))
        first = lambda c: F.struct(order(c).alias("place"), F.col(c).alias("target"))
        ends = edges.union(edges.select("dst", "src")).toDF("label", "near")
        moves = stored(ends.groupBy("label").agg(F.min(first("near")).alias("best"))
                       .select("label", F.least("best", first("label"))["target"].alias("target")), "graph-moves")
        rounds.append(moves)
        to = lambda side: moves.select(F.col("label").alias(side), F.col("target").alias(f"{side}_to"))
        edges = stored(edges.join(to("src"), "src").join(to("dst"), "dst")
                       .select(F.least("src_to", "dst_to").alias("src"), F.greatest("src_to", "dst_to").alias("dst"))
                       .where("src <> dst").distinct(), "graph-edges")
    for moves in rounds:
        labels = labels.join(moves, "label", "left").select("node", F.coalesce("target", "label").alias("label"))
    labels = stored(labels, "graph-labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
