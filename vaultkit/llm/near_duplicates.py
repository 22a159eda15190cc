"""Groups of near-duplicate documents by chosen-path similarity join.

A document is the set of its shingles (neighbouring words). Its signature holds,
for each of a number of hash functions, the shingle with the least hash. Trees of
nodes then bring alike documents together: a node picks one of these functions, or two,
and its documents go on to the child named by their minwise token there. Two sets agree on a
token with a probability equal to their similarity, so alike sets keep sharing
nodes while others part within a few levels.

Trees grow deeper with the number of documents, and each then misses more pairs. `forest` therefore
works out how many trees it takes until a pair that is just alike enough is missed
at most once in 10,000 times (MISSED), whatever the depth. All trees share one signature, so a
pair that agrees in few of its tokens is missed by many of them; signatures grow with the depth as well.

Nodes that share documents form a cluster. Within each, the full shingle sets
are compared exhaustively, in blocks of bounded size, and links are confirmed by the
exact similarity. Every block reports only the links that connect its documents,
never all pairs, and documents with equal sets take part as one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.bit_filter import build_filter, in_filter
from vaultkit.llm.storage import settled
from vaultkit.llm.tokens import LOWER, NON_SPACE, combine, mix, split_words, text_pieces

#: Greatest probability that no tree brings together two sets of just the similarity asked for.
MISSED = 1e-4
LEAST_DEPTH = 4
#: Hash functions for each level of a tree. Fewer need more trees, more take longer to compute.
TOKENS_PER_LEVEL = 16
SECOND_BRANCH = 0.25
BLOCK = 100
COLUMNS = 1 << 15
#: Stands for a null id, which sorts after all others.
_NO_ID = (1 << 63) - 1


def missed(similarity: float, depth: int, signature: int, trees: int) -> float:
    """Probability that two sets of this similarity share no last node of any tree."""
    equal = np.arange(signature + 1)
    chance = np.array([math.comb(signature, k) * similarity**k * (1 - similarity)**(signature - k) for k in equal.tolist()])
    # By the number of equal tokens: the probability that the sets stay together for the levels so far.
    together = np.ones(signature + 1)
    for _ in range(depth):
        child = equal / signature * together
        # The second branch is a new chance unless it picks the same token.
        together = child + SECOND_BRANCH * (1 - 1 / signature) * child * (1 - child)
    return float(chance @ (1 - together)**trees)


def forest(documents: int, percent: int) -> tuple[int, int, int]:
    """Depth of the trees, length of the signature and number of trees for so many documents."""
    # Chance meetings stay rare when depth grows with the logarithm of the number of sets.
    depth = max(LEAST_DEPTH, math.ceil(math.log10(documents + 1)) - 1)
    similarity = min(percent, 99) / 100
    # Pairs without any equal token are beyond all trees; they must be rare enough.
    signature = max(TOKENS_PER_LEVEL * depth, math.ceil(math.log(MISSED / 10) / math.log(1 - similarity)))
    trees = 1
    while missed(similarity, depth, signature, trees) > MISSED:
        trees += 1
    return depth, signature, trees


def _shingle_sets(column: pa.Array, width: int):
    """Row and sorted distinct shingle hashes of every text; a text of fewer words has one shingle."""
    for row, stop, data, bounds in text_pieces(column):
        words = split_words(LOWER[data], bounds, NON_SPACE)
        for i in range(stop - row):
            own = words.hash[words.first[i]:words.first[i + 1]]
            yield row + i, np.unique(combine(own, width if len(own) >= width else max(1, len(own))))


def _set_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each whole set; sets lie one after the other from their starts."""
    sizes = np.diff(np.append(starts, len(shingles))).astype(np.uint64)
    total, mixed = np.add.reduceat(shingles, starts), np.bitwise_xor.reduceat(mix(shingles), starts)
    return mix(total ^ (mixed * np.uint64(3) + sizes)).view(np.int64)


def _joined(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all sets in one row, and where each set starts."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate(sets), np.cumsum(sizes) - sizes


def shingle(docs: DataFrame, width: int, signature: int) -> DataFrame:
    """doc_id, n_shingles, key (equal for equal sets, null for the empty one) and signature of each document."""
    factors = mix(np.arange(1, signature + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches):
        for batch in batches:
            sets = [s for _, s in _shingle_sets(batch.column(1), width)]
            filled = [i for i, s in enumerate(sets) if len(s)]
            keys, signatures = [None] * len(sets), [b""] * len(sets)
            if filled:
                shingles, starts = _joined([sets[i] for i in filled])
                least = np.stack([np.minimum.reduceat(shingles * f, starts) >> np.uint64(32) for f in factors], 1).astype(np.uint32)
                for i, key, tokens in zip(filled, _set_keys(shingles, starts).tolist(), least):
                    keys[i], signatures[i] = key, tokens.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "key", "signature"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, key long, signature binary")


def _tree_nodes(sets: DataFrame, depth: int, length: int, trees: int) -> DataFrame:
    """(node, key): the last nodes of all trees that each set reaches."""

    def chosen(node: np.ndarray, turn: int) -> np.ndarray:
        return (mix(node + np.uint64(turn)) % np.uint64(length)).astype(np.int64)

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            signature = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32).reshape(-1, length)
            for tree in range(trees):
                row = np.arange(len(signature))
                node = np.full(len(row), mix(np.array([tree + 1], dtype=np.uint64))[0])
                for _ in range(depth):
                    again = np.flatnonzero(mix(node + np.uint64(7)) < np.uint64(int(SECOND_BRANCH * 2**64)))
                    token = np.concatenate([chosen(node, 1), chosen(node[again], 2)])
                    row, node = np.concatenate([row, row[again]]), np.concatenate([node, node[again]])
                    node = mix(mix(node + token.astype(np.uint64)) + signature[row, token])
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column(0).take(pa.array(row))], names=["node", "key"])

    return sets.select("key", "signature").mapInArrow(run, "node long, key long")


def components(edges: DataFrame) -> DataFrame:
    """(key, label) for every end of the edges (a, b): the least key that can be reached.

    Labels spread to neighbours, and then jump to the label of their label, until none changes.
    """
    both = settled(edges.union(edges.select("b", "a")).filter("a != b").distinct().toDF("key", "other"), "edges")
    labels = settled(both.groupBy("key").agg(F.min("other").alias("label")).withColumn("label", F.least("key", "label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("key").alias("other"), "label"), "other").groupBy("key").agg(F.min("label").alias("near")))
        spread = settled(labels.join(near, "key").select("key", F.least("label", "near").alias("label"), F.col("label").alias("before")), "labels")
        jump = spread.select(F.col("key").alias("label"), F.col("label").alias("further"))
        labels = settled(spread.join(jump, "label").select("key", F.col("further").alias("label"), "before"), "labels")
        if labels.filter("label != before").isEmpty():
            return labels.select("key", "label")


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of at least the given similarity, at most one for each set."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    known, place = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, len(known), COLUMNS):
        a, b = np.searchsorted(place, [start, start + COLUMNS])
        has = np.zeros((n, min(COLUMNS, len(known) - start)), np.float32)
        has[owner[a:b], place[a:b] - start] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    found, open_ = [], np.ones(n, bool)
    for root in range(n):
        reached = [root] if open_[root] else []
        open_[root] = False
        while reached:
            at = reached.pop()
            fresh = np.flatnonzero(linked[at] & open_)
            open_[fresh] = False
            reached += fresh.tolist()
            found += [(at, int(i)) for i in fresh]
    return found


def _confirmed(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets of each cluster; members are (key, doc_id, cluster)."""
    sizes = members.groupBy("cluster").count().select("cluster", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, "cluster")

    # The filter wants keys that are spread evenly, which ids and row numbers are not.
    spread = F.xxhash64("doc_id").alias("spread")
    wanted = docs.sparkSession.sparkContext.broadcast(build_filter(members.select(spread), "spread"))

    def sets(batches):
        for batch in batches:
            texts = batch.column(1).filter(pa.array(in_filter(wanted.value, batch.column(0).to_numpy())))
            found = [s for _, s in _shingle_sets(texts, width) if len(s)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(_set_keys(*_joined(found))), pa.array([s.tobytes() for s in found], pa.binary())],
                                                 names=["key", "shingles"])

    # Sets go out only of documents that can be members; copies of one set are dropped where the blocks are compared.
    full = docs.select(spread, "text").mapInArrow(sets, "key long, shingles binary").join(members.select("key", "cluster", "blocks"), "key")
    # Each pair of blocks of a cluster is a group of at most about 2 * BLOCK sets.
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = (full.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "key", "shingles"))

    def compare(group: pa.Table) -> pa.Table:
        keys, first = np.unique(group["key"].to_numpy(), return_index=True)
        packed = group["shingles"].take(pa.array(first)).to_pylist()
        pairs = _links([np.frombuffer(s, dtype=np.uint64) for s in packed], percent)
        return pa.table({"a": pa.array([keys[i] for i, _ in pairs], pa.int64()), "b": pa.array([keys[j] for _, j in pairs], pa.int64())})

    return dealt.groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every document's group of near duplicates.

    Documents are linked when their sets of `width`-word shingles have a Jaccard similarity of `percent`
    or more. Returns doc_id, n_shingles, component_id (least doc_id that links lead to) and
    kept (whether it is the document's own). Null and empty texts are linked with
    nothing; null ids come after all others; repeated rows belong to one group and share their verdict.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    depth, signature, trees = forest(docs.count(), percent)
    shingled = settled(shingle(docs, width, signature), "shingled")
    sets = settled(shingled.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "sets")
    nodes = settled(_tree_nodes(sets, depth, signature, trees).distinct(), "nodes")
    centres = nodes.groupBy("node").agg(F.min("key").alias("centre"), F.count("*").alias("n")).filter("n > 1").select("node", "centre")
    clusters = components(nodes.join(centres, "node").select(F.col("key").alias("a"), F.col("centre").alias("b")))
    members = settled(sets.select("key", "doc_id").join(clusters.withColumnRenamed("label", "cluster"), "key"), "members")
    groups = components(_confirmed(docs, members, width, percent))
    named = sets.select("key", "doc_id").join(groups, "key", "left").withColumn("label", F.coalesce("label", "key"))
    least = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "label").select("key", "component_id")
    given = lambda c: F.nullif(F.col(c), F.lit(_NO_ID)).alias(c)
    return (shingled.join(named, "key", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select(given("doc_id"), "n_shingles", given("component_id"), (F.col("doc_id") == F.col("component_id")).alias("kept")))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, that with the least id, with the columns it came with.

    Every row is a document of its own, whatever its id. Rows that are like no other all stay, also those with
    null or repeated ids and those without text. In a group, null ids come after all others.
    """
    # Row numbers hold only for rows that are dealt the same way each time.
    rows = settled(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), width, percent)
    groups = settled(groups.select(F.col("doc_id").alias("row"), "component_id"), "row-groups")
    ids = rows.select("row", F.coalesce(F.col("document.doc_id").cast("long"), F.lit(_NO_ID)).alias("id"))
    first = groups.join(ids, "row").groupBy("component_id").agg(F.min(F.struct("id", "row"))["row"].alias("row"))
    dropped = settled(groups.select("row").join(first, "row", "left_anti"), "near-duplicates")
    return rows.join(dropped, "row", "left_anti").select("document.*")
