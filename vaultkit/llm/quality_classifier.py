"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word one fixed random place and sign (its index),
and sums up for each word the indexes of the words around it, over the whole
corpus. Words used alike so get alike vectors, without a matrix factorisation.
A word counts in two forms: as written, and as its shape (THE!! is A!), which
carries the look of rare words. A document is the mean of its words' vectors.

A network with one hidden layer then maps the mean vector, its length and the
logarithm of the number of words to a probability. It is fitted with numpy on a
bounded sample of labelled documents, and its log-odds are divided by a
temperature that is chosen on a part of the sample kept out of the fit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.labelled import labelled_sample
from vaultkit.llm.tokens import NON_SPACE, mix, range_hashes, split_words, text_pieces

WORDS = 1 << 14
DIMENSIONS = 32
REACH = 2
HIDDEN = 32
EPOCHS = 30
THRESHOLD = 0.3

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[0x30:0x3A] = ord("0")
_SHAPE[0x41:0x5B] = ord("A")
_SHAPE[0x61:0x7B] = _SHAPE[0x80:] = ord("a")


class Network(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float


def _word_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each word as written and as its shape, and the first word of each text."""
    words = split_words(data, bounds, NON_SPACE)
    shape = _SHAPE[data]
    new = np.ones(len(data), bool)
    new[1:] = shape[1:] != shape[:-1]
    new[words.start] = True
    place = np.concatenate([[0], np.cumsum(new)])
    shapes = range_hashes(shape[new], place[words.start], place[words.end])
    half = np.uint64(WORDS // 2)
    return np.stack([words.hash % half, shapes % half + half], 1).astype(np.int64), words.first


def _index() -> tuple[np.ndarray, np.ndarray]:
    """The random place and sign of every word code."""
    h = mix(np.arange(1, WORDS + 1, dtype=np.uint64))
    return (h % np.uint64(DIMENSIONS)).astype(np.int64), np.where(h >> np.uint64(63), 1.0, -1.0)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all WORDS codes over every whole text, each of length 1 (or 0 if unseen).

    Every task sums into one matrix of fixed size; Spark adds up the tasks' whole-number rows.
    """
    place, sign = _index()

    def contexts(batches):
        total = np.zeros(WORDS * DIMENSIONS)
        for batch in batches:
            for _, _, data, bounds in text_pieces(batch.column(0)):
                codes, first = _word_codes(data, bounds)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for step in range(1, REACH + 1):
                    near = text[step:] == text[:-step]
                    left, right = codes[:-step][near], codes[step:][near]
                    for word, other in ((left, right), (right, left)):
                        for form in (0, 1):
                            at = (word * DIMENSIONS + place[other[:, form]][:, None]).ravel()
                            total += np.bincount(at, np.repeat(sign[other[:, form]], 2), len(total))
        rows = total.reshape(WORDS, DIMENSIONS).astype(np.int64)
        seen = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(rows[seen, d]) for d in range(DIMENSIONS))],
                                         names=["word", *(f"d{d}" for d in range(DIMENSIONS))])

    sums = docs.select("text").mapInArrow(contexts, "word long, " + ", ".join(f"d{d} long" for d in range(DIMENSIONS)))
    table = sums.groupBy("word").agg(*(F.sum(f"d{d}").alias(f"d{d}") for d in range(DIMENSIONS))).toArrow()
    vectors = np.zeros((WORDS, DIMENSIONS))
    if len(table):
        vectors[table["word"].to_numpy()] = np.stack([table[f"d{d}"].to_numpy() for d in range(DIMENSIONS)], 1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(vectors: np.ndarray, column: pa.Array):
    """For each piece of a text column: its first row, and the network's input for each text."""
    for row, stop, data, bounds in text_pieces(column):
        codes, first = _word_codes(data, bounds)
        count = np.diff(first)
        text = np.repeat(np.arange(stop - row), count)
        means = np.stack([np.bincount(text, (vectors[codes[:, 0], d] + vectors[codes[:, 1], d]), stop - row)
                          for d in range(DIMENSIONS)], 1) / np.maximum(count, 1)[:, None]
        yield row, np.column_stack([means, np.linalg.norm(means, axis=1), np.log1p(count)])


def _log_odds(net: Network, x: np.ndarray) -> np.ndarray:
    return np.maximum((x - net.centre) / net.scale @ net.inner + net.inner_bias, 0) @ net.outer + net.outer_bias


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _loss(z: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, z) - labels * z))


def fit(x: np.ndarray, labels: np.ndarray, batch: int = 128, rate: float = 0.01) -> Network:
    """Fit with Adam on four fifths of the rows, then choose the temperature on the rest.

    Without both labels, the share of label 1 is the score of all.
    """
    width = DIMENSIONS + 2
    draw = np.random.default_rng(5)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    flat = Network(np.zeros(width), np.ones(width), np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN),
                   float(np.log(share / (1 - share))), 1.0)
    if not 0 < labels.sum() < len(labels):
        return flat
    order = draw.permutation(len(x))
    kept, used = order[: len(x) // 5], order[len(x) // 5:]
    net = flat._replace(centre=x.mean(0), scale=x.std(0) + 1e-6)
    x_used, y = (x[used] - net.centre) / net.scale, labels[used]
    weights = [draw.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), np.array(flat.outer_bias)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(x_used))
        for at in range(0, len(order), batch):
            rows, target = x_used[order[at:at + batch]], y[order[at:at + batch]]
            hidden = np.maximum(rows @ weights[0] + weights[1], 0)
            error = (_probability(hidden @ weights[2] + weights[3]) - target) / len(target)
            back = np.outer(error, weights[2]) * (hidden > 0)
            step += 1
            for i, slope in enumerate((rows.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error, error.sum())):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] = weights[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    net = net._replace(inner=weights[0], inner_bias=weights[1], outer=weights[2], outer_bias=float(weights[3]))
    if len(kept):
        z = _log_odds(net, x[kept])
        net = net._replace(temperature=min(np.geomspace(0.25, 8, 41), key=lambda t: _loss(z / t, labels[kept])))
    return net


def fit_on(docs: DataFrame, labels: DataFrame, usable: Column, vectors: np.ndarray) -> Network:
    """Fit on labelled documents whose label row satisfies `usable`."""
    model = docs.sparkSession.sparkContext.broadcast(vectors)  # WORDS * DIMENSIONS floats

    def inputs(batches):
        for batch in batches:
            for row, x in _pooled(model.value, batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(x)), pa.array(list(x), pa.list_(pa.float64()))], names=["label", "x"])

    sample = labelled_sample(docs, labels, "quality", usable).mapInArrow(inputs, "label int, x array<double>").toArrow()
    x = np.concatenate([np.zeros(0), *(c.flatten().to_numpy() for c in sample["x"].chunks)]).reshape(-1, DIMENSIONS + 2)
    return fit(x, sample["label"].to_numpy().astype(np.float64))


def quality_scores(docs: DataFrame, vectors: np.ndarray, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score (probability of good quality) and predicted (1 from the threshold on) of every text.

    Null and empty texts have the zero vector and a score like any other; repeated rows score alike.
    """
    model = docs.sparkSession.sparkContext.broadcast((vectors, net))

    def score(batches):
        vectors, net = model.value
        for batch in batches:
            for row, x in _pooled(vectors, batch.column(1)):
                probability = _probability(_log_odds(net, x) / net.temperature)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(x)), pa.array(probability),
                     pa.array((probability >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")
