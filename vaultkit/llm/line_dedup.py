"""Remove lines that equal an earlier line but for one word.

The edit distance counts words: one put in, left out or exchanged. A line gives
a hashed key for itself and for every version of it with one word deleted
(its deletion neighbourhood). Lines within the bound have a key in common:

- a longer line without one word is the shorter line;
- two lines that exchange a word are equal without it. Such keys hold the place of the
  deleted word and the length, so equal keys prove the distance and no pair needs to be compared.

Each key then knows its earliest line, by a plain aggregation that a key in a third
of all lines cannot overload, and lines that come later are removed.

Most lines are like no other. Two lines that differ in one word agree in their
first or their second half, so only lines that share a half with a different line give
their deletion keys, and only with words deleted from the other half.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.bit_filter import build_filter, in_filter
from vaultkit.llm.storage import settled
from vaultkit.llm.tokens import LOWER, NON_SPACE, mix, split_words, text_pieces

#: Shorter lines are removed only if they are equal: one word in four is no small change.
LEAST_WORDS = 5
_NO_ID = (1 << 63) - 1
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))
_FULL, _SHORTENED, _EXCHANGED = 0, 1, 2


@lru_cache(maxsize=4)
def _powers(size: int) -> np.ndarray:
    steps = np.full(size, _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _lines(column: pa.Array):
    """Row, number in the text and prefix sums of the word hashes of every line that has a word."""
    for row, stop, data, bounds in text_pieces(column):
        words = split_words(LOWER[data], bounds, NON_SPACE)
        if not len(words.start):
            continue
        breaks = np.cumsum(np.r_[0, data == 10])
        text = np.searchsorted(bounds, words.start, side="right") - 1
        line = breaks[words.start]
        first = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (text[1:] != text[:-1])])
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(line)]):
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum(words.hash[a:b] * _powers(1 << max(10, (b - a).bit_length()))[: b - a], out=sums[1:])
            yield row + int(text[a]), int(line[a] - breaks[bounds[text[a]]]), sums


def _halves(sums: np.ndarray) -> np.ndarray:
    """Keys of the first and second halves, for a partner of the same length or longer, and for a shorter one."""
    n, keys = len(sums) - 1, []
    for shorter in (n, n - 1):
        half = shorter // 2
        tail = shorter - half
        last = (sums[n] - sums[n - tail]) * _power_back(n - tail)
        keys += [sums[half] + np.uint64(2 * shorter), last + np.uint64(2 * shorter + 1)]
    return mix(np.array(keys, dtype=np.uint64))


def _power_back(n: int) -> np.uint64:
    return np.uint64(pow(int(_BACK), n, 1 << 64))


def _deletions(sums: np.ndarray, first: int, last: int) -> np.ndarray:
    """Hash of the line without word i, for first <= i < last."""
    return sums[first:last] + (sums[-1] - sums[first + 1:last + 1]) * _BACK


def _keyed(docs: DataFrame, halves: np.ndarray) -> DataFrame:
    """(doc_id, line, key, kind) for each line and its deletion keys."""
    shared = docs.sparkSession.sparkContext.broadcast(halves)

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            doc, line, keys, kinds = [], [], [], []
            for row, number, sums in _lines(batch.column(1)):
                n = len(sums) - 1
                own, kind = [mix(sums[-1:] + np.uint64(n))], [_FULL]
                if n >= LEAST_WORDS:
                    met = in_filter(shared.value, _halves(sums).view(np.int64))
                    # A shared first half leaves the edit to the second, and the other way round.
                    first = 0 if met[1] or met[3] else (n - 1) // 2
                    last = n if met[0] or met[2] else n // 2 + 1
                    if met.any():
                        without, place = _deletions(sums, first, last), np.arange(first, last, dtype=np.uint64)
                        own += [mix(without + np.uint64(n - 1)), mix(mix(without + np.uint64(n)) + place)]
                        kind += [_SHORTENED] * len(place) + [_EXCHANGED] * len(place)
                keys.append(np.concatenate(own))
                kinds += kind
                doc.append(ids[row])
                line.append(number)
            sizes = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(doc, np.int64), sizes)), pa.array(np.repeat(np.array(line, np.int64), sizes)),
                 pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)), pa.array(kinds, pa.int32())],
                names=["doc_id", "line", "key", "kind"])

    return docs.mapInArrow(run, "doc_id long, line long, key long, kind int")


def _shared_halves(docs: DataFrame) -> np.ndarray:
    """Filter of the halves that different lines have."""

    def run(batches):
        for batch in batches:
            found = [(_halves(s), s[-1]) for _, _, s in _lines(batch.column(1)) if len(s) > LEAST_WORDS - 1]
            keys = np.concatenate([*(k for k, _ in found), np.zeros(0, np.uint64)])
            lines = np.repeat(np.array([w for _, w in found], np.uint64), 4)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(lines.view(np.int64))], names=["half", "content"])

    halves = docs.mapInArrow(run, "half long, content long").groupBy("half").agg(F.min("content").alias("a"), F.max("content").alias("b"))
    return build_filter(settled(halves.filter("a != b").select("half"), "halves"), "half")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines (lines with a word) and removed (numbers, from 0, of the lines that an earlier line is like).

    Earlier means a smaller doc_id, or further up in the same document. ASCII case and the kind of white space don't count.
    Null and empty texts have no lines; null ids come last; rows that repeat an id count as one document.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    keyed = settled(_keyed(docs, _shared_halves(docs)), "line-keys").withColumn("at", F.struct("doc_id", "line"))
    earliest = keyed.groupBy("key").agg(F.min("at").alias("any"), F.min(F.when(F.col("kind") == _FULL, F.col("at"))).alias("full"), F.count("*").alias("n"))
    met = keyed.join(earliest.filter("n > 1"), "key")
    # Two lines that are equal without a word each may be two edits apart; only the shorter line itself counts for them.
    before = F.when(F.col("kind") == _SHORTENED, F.col("full")).otherwise(F.col("any"))
    removed = met.filter(before < F.col("at")).groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("removed"))
    lines = keyed.filter(F.col("kind") == _FULL).groupBy("doc_id").agg(F.count_distinct("line").alias("n_lines"))
    return (docs.select("doc_id").distinct().join(lines, "doc_id", "left").join(removed, "doc_id", "left")
            .select(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("removed", F.expr("cast(array() as array<bigint>)")).alias("removed")))
