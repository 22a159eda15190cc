"""Hard negatives for contrastive training, by exact inner-product search with coordinate pruning.

Rows lie in buckets of about equal length, the longest first. A row that scores at least a threshold with an anchor makes a small
enough angle with it, and that bounds each of the row's coordinates. In every bucket, the ranges of the anchor's largest coordinates
(its focus) are looked up in sorted coordinate lists; only rows in all ranges are scored. The threshold is the score of the worst row
that the anchor would keep so far, so it rises from bucket to bucket, and buckets of short rows drop out as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.llm.storage import settled
from vaultkit.session import new_work_root

#: Bytes of anchors' vectors that go to every task at once; further anchors take further passes.
ANCHOR_BYTES = 32 << 20
FOCUS = 5
_BUCKET_ROWS = 1024
_ANCHOR_ROWS = 2048
_NOTHING = np.iinfo(np.int64).min

FOUND = "request long, row long, vec_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Requests(NamedTuple):
    """What is sought: for request i, the best rows of anchor[i] with scores from low[i] to high[i]."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Anchors(NamedTuple):
    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if largest < 1 << 53:  # exact in floating point, which is much faster
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


class Bucket:
    """Rows of about one length, with a sorted list for each coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.longest = lengths.max()
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def reaching(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of all pairs that score at least the anchor's threshold."""
        lengths = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1))
        reach = lengths * self.longest
        # Thresholds of 0 or less say nothing about the angle.
        cosine = np.where(least > 0, least / np.maximum(reach, 1e-300), -1.0)
        alive = np.flatnonzero(cosine <= 1 + 1e-9)
        if not len(alive):
            return alive, alive, alive
        directions = anchors[alive] / np.maximum(lengths[alive], 1e-300)[:, None]
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        angle = np.arccos(np.clip(np.take_along_axis(directions, focus, axis=1), -1, 1))
        width = np.arccos(np.clip(cosine[alive], -1, 1))[:, None]
        low, high = np.cos(np.minimum(np.pi, angle + width)) - 1e-9, np.cos(np.maximum(0, angle - width)) + 1e-9
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            here = focus == f
            first[here] = np.searchsorted(self.sorted[:, f], low[here], "left")
            last[here] = np.searchsorted(self.sorted[:, f], high[here], "right")
        sizes = last - first
        narrow = sizes.min(axis=1) < len(self.vectors) // 2
        # Where no list narrows the choice, the whole bucket is scored at once.
        wide = alive[~narrow]
        found = scores(anchors[wide], self.vectors)
        a, r = np.nonzero(found >= least[wide][:, None])
        parts = [(wide[a], r, found[a, r])]
        for i in np.flatnonzero(narrow).tolist():
            shortest = sizes[i].argmin()
            rows = self.order[first[i, shortest]:last[i, shortest], focus[i, shortest]]
            at = self.directions[rows][:, focus[i]]
            rows = rows[((at >= low[i]) & (at <= high[i])).all(axis=1)]
            found = scores(anchors[alive[i]][None], self.vectors[rows])[0]
            rows, found = rows[found >= least[alive[i]]], found[found >= least[alive[i]]]
            parts.append((np.full(len(rows), alive[i]), rows, found))
        return tuple(np.concatenate(p) for p in zip(*parts))


class Best:
    """The k best rows of each request so far, by score and then by id."""

    def __init__(self, requests: int, k: int):
        self.score = np.full((requests, k), _NOTHING)
        self.vec_id, self.row = np.zeros((2, requests, k), np.int64)

    def add(self, request: np.ndarray, score: np.ndarray, vec_id: np.ndarray, row: np.ndarray) -> None:
        k = self.score.shape[1]
        touched = np.unique(request)
        request = np.concatenate([request, np.repeat(touched, k)])
        score = np.concatenate([score, self.score[touched].ravel()])
        vec_id = np.concatenate([vec_id, self.vec_id[touched].ravel()])
        row = np.concatenate([row, self.row[touched].ravel()])
        order = np.lexsort((row, vec_id, ~score, request))
        request = request[order]
        rank = np.arange(len(request)) - np.searchsorted(request, request)
        order, at = order[rank < k], (request[rank < k], rank[rank < k])
        self.score[at], self.vec_id[at], self.row[at] = score[order], vec_id[order], row[order]


def _search(batches: Iterator[pa.RecordBatch], anchors: Anchors, requests: Requests, same_label: bool, k: int) -> Iterator[pa.RecordBatch]:
    best = Best(len(requests.anchor), k)
    bounds = np.searchsorted(requests.anchor, np.arange(len(anchors.row) + 1))  # requests are in order of their anchors
    for batch in batches:
        row, vec_id, label = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("row", "vec_id", "label"))
        vectors = batch.column("vector").flatten().to_numpy().reshape(len(row), -1)
        for start in range(0, len(row), _BUCKET_ROWS):
            here = slice(start, start + _BUCKET_ROWS)
            bucket = Bucket(vectors[here])
            for begin in range(0, len(anchors.row), _ANCHOR_ROWS):
                end = min(begin + _ANCHOR_ROWS, len(anchors.row))
                asked = slice(bounds[begin], bounds[end])
                if asked.start == asked.stop:
                    continue
                least = np.maximum(requests.low[asked], best.score[asked, -1])
                lowest = np.full(end - begin, np.iinfo(np.int64).max)
                np.minimum.at(lowest, requests.anchor[asked] - begin, least)
                a, r, score = bucket.reaching(anchors.vector[begin:end], lowest)
                a = a + begin
                fit = ((label[here][r] == anchors.label[a]) == same_label) & (row[here][r] != anchors.row[a])
                a, r, score = a[fit], r[fit], score[fit]
                # Each pair answers all requests of its anchor.
                times = bounds[a + 1] - bounds[a]
                pair = np.repeat(np.arange(len(a)), times)
                request = np.arange(len(pair)) - np.repeat(times.cumsum() - times, times) + bounds[a][pair]
                fit = (score[pair] >= np.maximum(requests.low[request], best.score[request, -1])) & (score[pair] <= requests.high[request])
                request, pair = request[fit], pair[fit]
                best.add(request, score[pair], vec_id[here][r[pair]], row[here][r[pair]])
    request, place = np.nonzero(best.score > _NOTHING)
    yield pa.record_batch({"request": request, "row": best.row[request, place], "vec_id": best.vec_id[request, place], "score": best.score[request, place]})


def _best_rows(index: DataFrame, anchors: Anchors, requests: Requests, same_label: bool, k: int) -> DataFrame:
    """The k best rows of every request over all tasks, with their rank from 1."""
    sent = index.sparkSession.sparkContext.broadcast((anchors, requests))
    found = index.select("row", "vec_id", "label", "vector").mapInArrow(lambda batches: _search(batches, *sent.value, same_label, k), FOUND)
    order = Window.partitionBy("request").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def index_by_length(embeddings: DataFrame, steps: int) -> DataFrame:
    """Rows that take part, as whole numbers and sorted by length, the longest first."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = embeddings.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("long")).alias("vector"))
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.when(F.size("vector") < width, F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))).otherwise(F.col("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    # The id spreads rows of one length over several tasks.
    dealt = (whole.select("vec_id", "label", padded.alias("vector"), length.alias("length"))
             .repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id"))
    return settled(dealt.drop("length").withColumn("row", F.monotonically_increasing_id()), "by-length")


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, steps: int = 256,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its best positives, the best-scoring rows of other labels that score clearly less.

    `embeddings` has vec_id, embedding and label; `is_anchor` is a condition on vec_id. A row's score is its inner product with the
    anchor, over components rounded down to 1/`steps` and counted in those steps. Ties go to the smaller vec_id. An anchor's
    positives are its best `positives` other rows of the same label. A negative scores between the two `percent` of the positive's
    score; with a score below 0 there is none. Columns: see NEGATIVES; rank counts from 1.

    Rows without a label or vector, or with a missing or infinite component, take no part. Shorter vectors count as filled up with
    zeros. Rows that share an id each count as a row of their own. Other columns are ignored. Scores must fit 64 bits.

    The search is exact: every anchor meets every row, in blocks of anchors of ANCHOR_BYTES that are broadcast in turn.
    """
    spark = embeddings.sparkSession
    index = index_by_length(embeddings, steps)
    chosen = index.filter(is_anchor)
    size = chosen.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = -(-size[0] * (size[1] or 1) * 8 // ANCHOR_BYTES)
    if not blocks:
        return spark.createDataFrame([], NEGATIVES)
    root = new_work_root(spark, "hard-negatives")
    for block in range(blocks):
        given = chosen.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toArrow()
        row, vec_id, label = (given.column(n).to_numpy() for n in ("row", "vec_id", "label"))
        anchors = Anchors(row, vec_id, label, given.column("vector").combine_chunks().flatten().to_numpy().reshape(len(row), -1))
        every = np.arange(len(row))
        free = Requests(every, np.full(len(row), _NOTHING + 1), np.full(len(row), np.iinfo(np.int64).max))
        best = _best_rows(index, anchors, free, True, positives).orderBy("request", "rank").toArrow()
        anchor, positive, score = (best.column(n).to_numpy() for n in ("request", "vec_id", "score"))
        low, high = -(-score * percent[0] // 100), score * percent[1] // 100
        asked = spark.createDataFrame(pa.table({"request": np.arange(len(anchor)), "anchor_id": vec_id[anchor], "positive_id": positive, "positive_score": score}))
        found = _best_rows(index, anchors, Requests(anchor, low, high), False, negatives)
        # A few rows for each anchor of the block.
        (found.join(F.broadcast(asked), "request")
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{root}/block={block}"))
    return spark.read.schema(NEGATIVES).parquet(*(f"{root}/block={block}" for block in range(blocks)))
