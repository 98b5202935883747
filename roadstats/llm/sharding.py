"""Resharding by minimum-cost flow: new shard sizes, moving as few bytes as possible.

The documents of every old shard are cut into blocks by a hash of their id.
The flow problem has one node per old shard (its size), one per new shard
(its capacity) and a transfer node between them: bytes that stay cost
nothing, bytes that pass through the transfer node cost one each.  Its
solution says how many bytes go from each old shard to each new one, and
blocks are dealt out accordingly.  Only shards that gain or lose blocks have
to be written again.

The driver sees one row per old shard; the table of blocks is bounded by
``shards * BLOCKS`` rows and is the only thing broadcast.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstats.llm.tables import read, text_or_empty, written
from roadstats.session import new_run_dir

BLOCKS = 4096
ROW_BYTES = 16


def min_cost_flow(edges: list[tuple[int, int, int, int]], source: int, sink: int) -> list[int]:
    """Flow on each ``(from, to, capacity, cost)`` edge of a cheapest maximum flow; costs are not negative."""
    out: dict[int, list[int]] = {}
    arcs = []
    for u, v, capacity, cost in edges:
        for a, b, room, price in ((u, v, capacity, cost), (v, u, 0, -cost)):
            out.setdefault(a, []).append(len(arcs))
            arcs.append([b, room, price])
    while True:
        price, came, queue = {source: 0}, {}, deque([source])
        while queue:
            u = queue.popleft()
            for k in out.get(u, []):
                v, room, cost = arcs[k]
                if room and price[u] + cost < price.get(v, float("inf")):
                    price[v], came[v] = price[u] + cost, k
                    queue.append(v)
        if sink not in came:
            return [arcs[2 * i + 1][1] for i in range(len(edges))]
        path, v = [], sink
        while v != source:
            path.append(came[v])
            v = arcs[came[v] ^ 1][0]
        step = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= step
            arcs[k ^ 1][1] += step


def transfers(sizes: dict[int, int], capacities: Sequence[int]) -> list[tuple[int, int, int]]:
    """``(old, new, bytes)``, what stays included, for the fewest bytes moved.

    Shard numbers that both layouts have may keep their bytes in place.
    Capacities must add up to at least the sizes.
    """
    old, new, hub, source, sink = (lambda s: 2 * s), (lambda s: 2 * s + 1), -1, -2, -3
    edges = [(source, old(s), n, 0) for s, n in sizes.items()]
    edges += [(new(s), sink, n, 0) for s, n in enumerate(capacities)]
    stay = {s: len(edges) + i for i, s in enumerate(s for s in sizes if 0 <= s < len(capacities))}
    edges += [(old(s), new(s), sizes[s], 0) for s in stay]
    leave = {s: len(edges) + i for i, s in enumerate(sizes)}
    edges += [(old(s), hub, sizes[s], 1) for s in sizes]
    enter = len(edges)
    edges += [(hub, new(s), n, 0) for s, n in enumerate(capacities)]
    flow = min_cost_flow(edges, source, sink)
    moves = [(s, s, flow[k]) for s, k in stay.items() if flow[k]]
    room = deque([s, flow[enter + s]] for s in range(len(capacities)) if flow[enter + s])
    for s, k in leave.items():
        left = flow[k]
        while left:
            part = min(left, room[0][1])
            moves.append((s, room[0][0], part))
            left -= part
            room[0][1] -= part
            if not room[0][1]:
                room.popleft()
    return moves


def place(docs: DataFrame, old_shard: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard``, its place in a layout of ``shards`` equally large shards.

    Sizes are the text's bytes plus 16; null texts have none.  ``old_shard``
    holds a shard number; rows where it is null have to move.  Columns named
    ``shard`` or ``shard_block`` are replaced.
    """
    docs = docs.drop("shard", "shard_block")
    where = F.coalesce(F.col(old_shard).cast("int"), F.lit(-1))
    size = F.octet_length(text_or_empty(text_col)).cast("long") + ROW_BYTES
    block = F.pmod(F.xxhash64(id_col), F.lit(BLOCKS)).cast("int")
    before = Window.partitionBy("o").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written(docs.groupBy(where.alias("o"), block.alias("b")).agg(F.sum(size).alias("size")), "blocks")
    sizes = {r.o: r["size"] for r in blocks.groupBy("o").agg(F.sum("size").alias("size")).collect()}
    total = sum(sizes.values())
    capacities = [total * (s + 1) // shards - total * s // shards for s in range(shards)]
    cuts, reached = [], dict.fromkeys(sizes, 0)
    for old, new, n in transfers(sizes, capacities):
        cuts.append((old, new, reached[old], reached[old] + n))
        reached[old] += n
    cuts = docs.sparkSession.createDataFrame(cuts, "c int, shard int, low long, high long")
    middle = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.floor(F.col("size") / 2)
    dealt = (blocks.withColumn("middle", middle)
             .join(F.broadcast(cuts), (F.col("o") == F.col("c")) & (F.col("middle") >= F.col("low")) & (F.col("middle") < F.col("high")))
             .select(F.struct("o", "b").alias("shard_block"), "shard"))
    return docs.withColumn("shard_block", F.struct(where.alias("o"), block.alias("b"))).join(F.broadcast(dealt), "shard_block").drop("shard_block")


def write_shards(placed: DataFrame, folder: str, old_shard: str | None = None) -> DataFrame:
    """Write the shards as Parquet folders ``shard=N`` and read them back.

    With ``old_shard``, only shards that gained or lost rows are written; the
    others can stay where they are.  Large shards become several files.
    """
    spark = placed.sparkSession
    if old_shard:
        moved = placed.where(~F.col("shard").eqNullSafe(F.col(old_shard)))
        changed = {r[0] for r in moved.select("shard").distinct().collect() + moved.select(old_shard).distinct().collect()}
        placed = placed.where(F.col("shard").isin(sorted(changed - {None})))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder)


def with_slots(shards: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of shard files with ``shard`` and ``slot``, each row's place in its shard from 0 without gaps."""
    rows = shards.select(*columns, "shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("nth"))
    before = Window.partitionBy("s").orderBy("f").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy(F.col("shard").alias("s"), F.col("file").alias("f")).agg(F.count("*").alias("n"))
    bases = files.select("f", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, F.col("file") == F.col("f")).withColumn("slot", F.col("base") + F.col("nth")).drop("file", "f", "nth", "base")


def reshard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard files of documents that lay in shards by source, which are uneven, and now fill equally large ones."""
    by_source = F.pmod(F.xxhash64("source"), F.lit(shards)).cast("int")
    placed = place(docs.withColumn("source_shard", by_source), "source_shard", shards).drop("source_shard")
    return write_shards(placed, new_run_dir(docs.sparkSession, "shards"))


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies after resharding, with the size and checksum of its stored text."""
    text = text_or_empty("text")
    shards = reshard(read(spark, folder, "documents").select("doc_id", "text", "source"))
    rows = with_slots(shards, "doc_id", (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
                      F.crc32(text.cast("binary")).alias("text_crc32"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
