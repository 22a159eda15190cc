"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its lower-cased words and of their stems (their first
STEMS bytes, which inflected forms share), hashed into BUCKETS terms. Each
term has a weight and a short vector; the score adds the weights and the dot
products of all pairs of vectors, so a pair of terms can count for more (or
less) than the two alone. The sum over pairs takes linear time:
half of (sum of vectors)^2 - (sum of squared vectors).

The machine is fitted with numpy on a bounded sample of labelled documents
(labelled.SAMPLE_ROWS) and applied to every whole text inside Spark tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.labelled import labelled_sample
from vaultkit.llm.tokens import ALPHANUMERIC, LOWER, range_hashes, split_words, text_pieces

BUCKETS = 1 << 19
FACTORS = 4
EPOCHS = 5
LEAST_DOCUMENTS = 5
STEMS = (4, 5)
SPARSITY = 10.0
THRESHOLD = 0.3


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _term_sets(column: pa.Array):
    """For each piece of a text column: its first row, and the terms of each text (sorted, each once)."""
    for row, stop, data, bounds in text_pieces(column):
        data = LOWER[data]
        words = split_words(data, bounds, ALPHANUMERIC)
        stems = [range_hashes(data, words.start, np.minimum(words.end, words.start + size)) + np.uint64(size) for size in STEMS]
        terms = (np.stack([words.hash, *stems], 1) % np.uint64(BUCKETS)).astype(np.int32)
        yield row, [np.unique(terms[words.first[i]:words.first[i + 1]]) for i in range(stop - row)]


def _rows(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.zeros(0, np.int32)])


def _raw_scores(machine: Machine, row: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of n term sets, and the sum of the vectors of each."""
    v = machine.vectors[terms]
    sums = np.stack([np.bincount(row, v[:, f], n) for f in range(v.shape[1])], 1)
    pairs = (sums**2).sum(1) - np.bincount(row, (v**2).sum(1), n)
    return machine.bias + np.bincount(row, machine.weights[terms], n) + pairs / 2, sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(sets: list[np.ndarray], labels: np.ndarray, batch: int = 256, rate: float = 0.15) -> Machine:
    """Fit on the log loss, with a penalty that keeps the weights of most terms at exactly 0.

    Without it, thousands of neutral words would drown one insult in a long text.
    Only terms with a weight take part in pairs.

    Terms in fewer than LEAST_DOCUMENTS of the documents say nothing and keep weight 0.
    Without both labels, the share of label 1 is the score of all.
    """
    draw = np.random.default_rng(11)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    weights, vectors = np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, FACTORS), np.float32)
    counts = np.zeros(BUCKETS, np.int64)
    for terms in sets:  # distinct in each set
        counts[terms] += 1
    known = np.flatnonzero(counts >= LEAST_DOCUMENTS)
    if not 0 < labels.sum() < len(labels) or not len(known):
        return Machine(bias, weights, vectors)
    place = np.full(BUCKETS, -1, np.int32)
    place[known] = np.arange(len(known))
    sets = [p[p >= 0] for p in (place[s] for s in sets)]
    w, v = np.zeros(len(known)), draw.normal(0, 0.01, (len(known), FACTORS))
    pull, squares_w, squares_v = np.zeros(w.shape), np.zeros(w.shape), np.full(v.shape, 1.0)
    for _ in range(EPOCHS):
        order = draw.permutation(len(sets))
        for at in range(0, len(order), batch):
            picked = order[at:at + batch]
            row, terms = _rows([sets[i] for i in picked])
            active = v * (w != 0)[:, None]
            raw, sums = _raw_scores(Machine(bias, w, active), row, terms, len(picked))
            error = _sigmoid(raw) - labels[picked]
            slope_w = np.bincount(terms, error[row], len(w))
            slope_v = np.stack([np.bincount(terms, (error * sums[:, f])[row], len(w)) for f in range(FACTORS)], 1)
            slope_v = (slope_v - slope_w[:, None] * active) * (w != 0)[:, None]
            rates = (np.sqrt(squares_w + slope_w**2) - np.sqrt(squares_w)) / rate
            pull += slope_w - rates * w
            squares_w += slope_w**2
            w = -np.sign(pull) * np.maximum(np.abs(pull) - SPARSITY, 0) / ((1 + np.sqrt(squares_w)) / rate)
            squares_v += slope_v**2
            v -= 0.1 * rate * slope_v / np.sqrt(squares_v)
            bias -= 0.1 * rate * float(error.mean())
    v[w == 0] = 0
    weights[known], vectors[known] = w, v
    return Machine(bias, weights, vectors)


def fit_on(docs: DataFrame, labels: DataFrame, usable: Column) -> Machine:
    """Fit on labelled documents whose label row satisfies `usable`."""

    def terms(batches):
        for batch in batches:
            for row, sets in _term_sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sets, pa.list_(pa.int32()))], names=["label", "terms"])

    sample = labelled_sample(docs, labels, "toxic", usable).mapInArrow(terms, "label int, terms array<int>").toArrow()
    sets = [s.values.to_numpy() for chunk in sample["terms"].chunks for s in chunk]
    return fit(sets, sample["label"].to_numpy().astype(np.float64))


def toxicity_scores(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD, keep_below: bool = False) -> DataFrame:
    """Score every text; the score is the probability of toxicity.

    Returns doc_id, score and predicted (1 from the threshold on). With keep_below, returns instead the
    documents under the threshold with the columns they came with. Empty and null texts
    score by the bias alone; repeated rows score alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(machine)  # BUCKETS * (FACTORS + 1) floats
    names = docs.columns
    text = names.index("text")

    def score(batches):
        for batch in batches:
            for row, sets in _term_sets(batch.column(text)):
                probability = _sigmoid(_raw_scores(model.value, *_rows(sets), len(sets))[0])
                piece = batch.slice(row, len(sets))
                if keep_below:
                    yield piece.filter(pa.array(probability < threshold))
                else:
                    yield pa.RecordBatch.from_arrays(
                        [piece.column(0), pa.array(probability), pa.array((probability >= threshold).astype(np.int32))],
                        names=["doc_id", "score", "predicted"])

    if keep_below:
        numbered = docs.toDF(*[f"c{i}" for i in range(len(names))])
        return numbered.mapInArrow(score, numbered.schema).toDF(*names)
    docs, text = docs.select(F.col("doc_id").cast("long"), "text"), 1
    return docs.mapInArrow(score, "doc_id long, score double, predicted int")
