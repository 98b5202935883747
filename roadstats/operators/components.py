"""Connected components of a bipartite graph, as iterated DataFrame joins.

Nodes (for example crashes) are linked when they share a member (for example
a VIN).  The members are first replaced by links: each node of a member is
linked to the member's smallest node.  Then two steps alternate until nothing
changes: every node's greater neighbours are linked to its smallest
neighbour, then every node's smaller neighbours are.  Both keep components
whole and draw each towards a star around its smallest node, so a chain
settles in a number of rounds that grows with the logarithm of its length.

Each round's links are written as a table in the session's shared checkpoint
folder and read back, which cuts the lineage and keeps plans the same size,
so a lost executor repeats one round, not the whole history.  Smallest
neighbours are partial aggregates and the joins that return them are split by
adaptive execution, so a hot member or node does not fill one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadstats.session import new_run_dir
from roadstats.streaming.store import remove_own_path


def _relink(links: DataFrame, greater: bool) -> DataFrame:
    """Link each node's greater (or smaller) neighbours, and for the latter the node itself, to its smallest one."""
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = both.where("v > u") if greater else both.where("v < u").union(smallest.select("u", "u"))
    return near.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()


def connected_components(edges: DataFrame, node: str, member: str) -> DataFrame:
    """Component label (smallest node id) for every node of ``edges(node, member)``.

    Returns ``(node, label)`` with one row per distinct non-NULL node.
    """
    spark = edges.sparkSession
    work = new_run_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    def marked(df: DataFrame, name: str) -> tuple[DataFrame, dict]:
        """The links written, with their number and the sum of their hashes, taken while writing."""
        mark = Observation()
        links = written(df.observe(mark, F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")), name)
        return links, mark.get

    e = written(edges.where(F.col(node).isNotNull() & F.col(member).isNotNull())
                .select(F.col(node).alias("n"), F.col(member).alias("m")).distinct(), "edges")
    hubs = e.groupBy("m").agg(F.min("n").alias("v"))
    links, last = marked(e.join(hubs, "m").select(F.col("n").alias("u"), "v").where("u != v").distinct(), "round-0")
    rounds = 0
    while last["n"]:
        rounds += 1
        larger = _relink(links, greater=True)
        links, now = marked(_relink(larger, greater=False), f"round-{rounds}")
        remove_own_path(spark, f"{work}/round-{rounds - 1}")
        if now == last:
            break
        last = now
    labels = links.groupBy("u").agg(F.min("v").alias("label"))
    return (e.select("n").distinct().join(labels, F.col("n") == F.col("u"), "left")
            .select(F.col("n").alias(node), F.coalesce("label", "n").alias("label")))
