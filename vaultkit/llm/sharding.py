"""Even shards that keep linked documents together, by balanced label propagation.

Documents that share a link key are neighbours. Every linked document starts with
the label of a shard picked by hash, and every link names the shard that most of its
documents have as label. A shard admits links as a whole, the largest first, and only as many as
its quota has room for. In the next round, each link that was turned down names
any shard that has room for all its documents. Rounds end when no link that waits fits into any shard.

Last, documents without links fill up the shards, together with those whose link is larger than
a shard or fits into none as a whole, so that the counts are exact. Only such links are cut.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.llm.storage import global_positions, settled

#: Links of about the same size are admitted in so many parts.
PARTS = 1024


def _lookup(values: list, place: Column) -> Column:
    return F.element_at(F.array(*(F.lit(int(v)).cast("long") for v in values)), place.cast("int") + 1)


def _shard_counts(rows: DataFrame, column: str, shards: int) -> list[int]:
    found = {r[0]: r[1] for r in rows.groupBy(column).count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def propagate(links: DataFrame, quota: list[int]) -> DataFrame:
    """Rows (link, shard) of all links that fit into a shard as a whole, from rows (node, link) with one link for each node."""
    label = F.pmod(F.xxhash64("node"), F.lit(len(quota))).cast("int").alias("shard")
    labels = links.groupBy("link", label).count()
    most = F.max(F.struct("count", F.xxhash64("link", "shard"), "shard"))["shard"]
    waiting = settled(labels.groupBy("link").agg(F.sum("count").alias("members"), most.alias("named")), "shard-links")
    room, homes = list(quota), []
    while True:
        shards = F.array(*(F.struct(F.lit(n).cast("long").alias("room"), F.lit(s).alias("shard")) for s, n in enumerate(room)))
        fits = F.filter(shards, lambda s: s["room"] >= F.col("members"))["shard"]
        turn = F.lit(len(homes))
        other = F.get("fits", F.pmod(F.xxhash64("link", turn), F.greatest(F.size("fits"), F.lit(1))).cast("int"))
        # Large links come first, as small ones find room more easily.
        part = F.pmod(F.xxhash64("link", turn, F.lit("part")), F.lit(PARTS)) - F.floor(F.log2("members")) * PARTS
        # A link keeps its own shard in the first round only: one that too many ask for would turn them down for ever.
        named = other if homes else F.when(F.array_contains("fits", F.col("named")), F.col("named")).otherwise(other)
        asked = settled(waiting.withColumn("fits", fits).filter(F.size("fits") > 0)
                        .select("link", "members", named.alias("named"),
                                part.alias("part")), "shard-wishes")
        # One row for each part of a shard's links.
        before = Window.partitionBy("named").orderBy("part")
        parts = asked.groupBy("named", "part").agg(F.sum("members").alias("members")).withColumn("upto", F.sum("members").over(before))
        admitted = settled(parts.filter(F.col("upto") <= _lookup(room, F.col("named"))).select("named", "part", "members"), "shard-parts")
        if asked.isEmpty():
            break
        for shard, members in admitted.groupBy("named").agg(F.sum("members")).collect():
            room[shard] -= members
        homes.append(asked.join(admitted.select("named", "part"), ["named", "part"], "left_semi").select("link", F.col("named").alias("shard")))
        waiting = asked.join(admitted.select("named", "part"), ["named", "part"], "left_anti").select("link", "members", "named")
    return reduce(DataFrame.union, homes, waiting.select("link", F.col("named").alias("shard")).limit(0))


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The documents, brought together by shard; those with equal texts are linked.

    Returns the columns they came with, shard (from 0) and slot (place in the shard, from 0 without gaps), which replace
    columns of these names. Rows are in the order of shard and slot, so that each file written from them holds a
    stretch of one shard or of neighbouring ones. Numbers of rows differ by one at most. A null text counts as
    empty, and repeated rows are documents of their own that stay together.
    """
    # Row numbers hold only for rows that are dealt the same way each time.
    rows = settled(docs.drop("shard", "slot").select(F.monotonically_increasing_id().alias("node"), F.struct("*").alias("document")), "shard-rows")
    nodes = settled(rows.select("node", F.col("document.doc_id").cast("long").alias("doc_id"),
                                F.xxhash64(F.coalesce("document.text", F.lit(""))).alias("link")), "shard-nodes")
    total = nodes.count()
    quota = [*(total // shards + (s < total % shards) for s in range(shards)), 0]
    shared = nodes.groupBy("link").count().filter(F.col("count").between(2, quota[0])).select("link")
    homes = settled(propagate(nodes.select("node", "link").join(shared, "link", "left_semi"), quota[:-1]), "shard-homes")
    # Documents without a home stand after the last shard, which has no quota, and so fill the free slots.
    placed = nodes.join(homes, "link", "left").withColumn("shard", F.coalesce("shard", F.lit(shards)))
    placed = global_positions(placed, "slot", F.col("shard"), F.col("link"), F.col("doc_id"), F.col("node"))
    have = _shard_counts(placed, "shard", shards + 1)
    starts = [0, *accumulate(have)][:-1]
    over = [0, *accumulate(max(0, h - q) for h, q in zip(have, quota))][:-1]
    free = [0, *accumulate(max(0, q - h) for h, q in zip(have, quota))]
    place = F.col("slot") - _lookup(starts, F.col("shard"))
    stays = F.col("place") < _lookup(quota, F.col("shard"))
    surplus = F.col("place") - _lookup(quota, F.col("shard")) + _lookup(over, F.col("shard"))
    # The shard whose range of free slots holds the surplus row.
    taker = F.size(F.filter(F.array(*(F.lit(f).cast("long") for f in free[1:])), lambda f: f <= F.col("surplus")))
    places = (placed.withColumn("place", place).withColumn("surplus", F.when(~stays, surplus))
              .withColumn("taker", F.when(F.col("surplus").isNotNull(), taker))
              .select("node", F.coalesce("taker", "shard").cast("int").alias("shard"),
                      F.when(F.col("taker").isNull(), F.col("place"))
                      .otherwise(F.col("surplus") - _lookup(free[:-1], F.col("taker")) + _lookup(have, F.col("taker"))).alias("slot")))
    dealt = rows.join(settled(places, "shard-places"), "node").select("document.*", "shard", "slot")
    return dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


def manifest(sharded: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard and slot of sharded documents."""
    text = F.coalesce("text", F.lit(""))
    return sharded.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"), "shard", "slot")
