"""Find and cut benchmark passages out of training texts.

The benchmark items are normalised to words and put into a generalised suffix
automaton: one state machine that knows every run of words of every item. Each
document streams through it once, and the machine tracks the longest run of
words that ends at the current word and stands in an item. Where that length
reaches the limit (ten words), or a shorter item is covered as a whole, the
words are marked.

The benchmark goes through in blocks of at most BLOCK_WORDS words. A block is
all that is ever held on the driver or broadcast; a larger benchmark means more
passes over the documents, not larger machines. Runs of words that no item
contains are skipped with numpy, which leaves few words to the state machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.tokens import ALPHANUMERIC, LOWER, split_words, text_pieces

BLOCK_WORDS = 100_000
WINDOW = 10

_STATE = "words array<int>, items array<string>"


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    `shortest` is the length of the shortest match that can matter, so shorter
    runs of known words need no look.
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int = WINDOW):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, np.searchsorted(self.vocabulary, w).tolist()) for item, w in items if len(w)]
        self.shortest = min((min(len(w), window) for _, w in coded), default=window)
        ends = [self._insert(words) for _, words in coded]
        # Items by the state of each full window, and whole short items by the state where they end.
        # Those without an id leave an empty set, so that their words are found all the same.
        self.windows: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        for (item, words), end in zip(coded, ends):
            named = set() if item is None else {item}
            if len(words) < window:
                self.whole.setdefault(end, set()).update(named)
            else:
                for state, length in self.steps(words):
                    if length >= window:
                        self.windows.setdefault(self._shortened(state), set()).update(named)

    def _insert(self, words: list[int]) -> int:
        last = 0
        for word in words:
            last = self._extend(last, word)
        return last

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add(self.length[last] + 1, {}, 0)
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at != -1:
            target = self.next[at][word]
            exact = self.length[target] == self.length[at] + 1
            self.link[state] = target if exact else self._split(at, word, target)
        return state

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the runs of `target` that are reached from `at` a state of their own."""
        copy = self._add(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while at != -1 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _shortened(self, state: int) -> int:
        """The state of the match's last `window` words."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def steps(self, words) -> Iterator[tuple[int, int]]:
        """State and length of the longest match that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def match(self, hashes: np.ndarray) -> tuple[set[int], set[str]]:
        """Positions of the words inside an occurrence, and the items that occur."""
        hit: set[int] = set()
        items: set[str] = set()
        if not len(self.vocabulary) or len(hashes) < self.shortest:
            return hit, items
        code = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[code] == hashes, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            for place, (state, length) in enumerate(self.steps(code[start:end].tolist()), start + 1):
                if length >= self.window:
                    hit.update(range(place - self.window, place))
                    items |= self.windows[self._shortened(state)]
                if self.whole:
                    at = state
                    while at > 0:
                        if at in self.whole and self.length[at] <= length:
                            hit.update(range(place - self.length[at], place))
                            items |= self.whole[at]
                        at = self.link[at]
        return hit, items


def item_words(text: str | None) -> np.ndarray:
    """Hashes of the normalised words of one text."""
    data = LOWER[np.frombuffer((text or "").encode(), dtype=np.uint8)]
    return split_words(data, np.array([0, len(data)]), ALPHANUMERIC).hash


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Items with their words, in blocks of at most BLOCK_WORDS words (one item at least)."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        words = item_words(text)
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    if block:
        yield block


def _pass(docs: DataFrame, automaton, finish, schema: str) -> DataFrame:
    """One look at every text. The last two columns carry what earlier blocks found; `finish` makes the output."""

    def run(batches):
        machine = automaton.value
        for batch in batches:
            carried = batch.columns[-2:]
            for row, stop, data, bounds in text_pieces(batch.column(batch.schema.get_field_index("text"))):
                words = split_words(LOWER[data], bounds, ALPHANUMERIC)
                found = []
                for i in range(stop - row):
                    hit, items = machine.match(words.hash[words.first[i] : words.first[i + 1]])
                    found.append((sorted(hit.union(carried[0][row + i].as_py())),
                                  sorted(items.union(carried[1][row + i].as_py()))))
                yield finish(batch.slice(row, stop - row), data, bounds, words, found)

    return docs.mapInArrow(run, schema)


def _matched(docs: DataFrame, benchmark: DataFrame, finish, schema: str) -> DataFrame:
    """Stream `docs` (with a column `text`) through every block, then through `finish`."""
    blocks = _blocks(benchmark)
    block = next(blocks, [])
    carried = docs.withColumns({"carried_words": F.expr("cast(array() as array<int>)"),
                                "carried_items": F.expr("cast(array() as array<string>)")})

    def carry(batch, data, bounds, words, found):
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array([w for w, _ in found], pa.list_(pa.int32())),
             pa.array([i for _, i in found], pa.list_(pa.string()))], names=batch.schema.names)

    while True:
        following = next(blocks, None)
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block))
        if following is None:
            return _pass(carried, automaton, finish, schema)
        carried = _pass(carried, automaton, carry, carried.schema)
        block = following


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in the benchmark.

    Returns doc_id, n_words, n_hit (words inside an occurrence), items (ids as
    sorted text), items_sha256 (of the comma-joined ids) and contaminated. Null
    and empty texts have no words; repeated rows each get their row; items
    without words match nothing. The words of items without an id count, but `items` can't name them.
    """

    def report(batch, data, bounds, words, found):
        joined = [",".join(i) for _, i in found]
        return pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array(np.diff(words.first), pa.int64()),
            pa.array([len(w) for w, _ in found], pa.int64()),
            pa.array([len(i) for _, i in found], pa.int64()),
            pa.array([hashlib.sha256(j.encode()).hexdigest() for j in joined]),
            pa.array([bool(w) for w, _ in found]),
            pa.array([i for _, i in found], pa.list_(pa.string())),
        ], names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"])

    return _matched(docs.select(F.col("doc_id").cast("long"), "text"), benchmark, report,
                    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                    "contaminated boolean, items array<string>")


def remove_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without their benchmark passages, with the columns they came with.

    A marked run of words is cut from its first to its last letter and leaves a
    line break, so that its neighbours don't join into a new run. Documents with no
    words but benchmark words are dropped; all others stay, n_chars (if there) brought up to date.
    """
    names = docs.columns
    numbered = docs.toDF(*[n if n == "text" else f"c{i}" for i, n in enumerate(names)])

    def cut(batch, data, bounds, words, found):
        texts, keep = [], []
        for i, (hit, _) in enumerate(found):
            first, last = int(words.first[i]), int(words.first[i + 1])
            keep.append(not hit or len(hit) < last - first)
            if not hit:
                texts.append(None)
                continue
            places = np.array(hit) + first
            breaks = np.flatnonzero(np.diff(places) > 1)
            starts = words.start[places[np.r_[0, breaks + 1]]]
            ends = words.end[places[np.r_[breaks, len(places) - 1]]]
            edges = [int(bounds[i]), *np.stack([starts, ends], 1).ravel().tolist(), int(bounds[i + 1])]
            texts.append(b"\n".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode())
        at = batch.schema.get_field_index("text")
        changed = pa.array([t is not None for t in texts])
        columns = list(batch.columns[:-2])
        columns[at] = pa.compute.if_else(changed, pa.array(texts, columns[at].type), columns[at])
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-2]).filter(pa.array(keep))

    clean = _matched(numbered, benchmark, cut, numbered.schema).toDF(*names)
    if "n_chars" in names:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean
