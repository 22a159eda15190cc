"""Remove passages that repeat earlier text, with suffix arrays.

Any LENGTH bytes that also start earlier in the corpus are removed. To find them,
suffixes are sorted and neighbours compared, but one sorted list of all
suffixes doesn't fit anywhere. So equal passages are first made to meet: every
window of LENGTH bytes is assigned to its anchor, the GRAM-byte piece in it with
the least hash. Equal windows have equal anchors, at equal places. Windows with
one anchor in a row make a segment, and segments meet by their anchor's hash.

Segments whose anchor stands nowhere else are left out by a first count of
anchor hashes, and within a task equal segments are reduced to the earliest, so
that a passage in a third of all documents arrives once per task and not once per document.

The suffix array of the segments that meet is built in two stages. Only
suffixes smaller than their successor are sorted by comparison; one scan over the buckets of
first bytes puts all others in place, since each follows from its successor's place.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm.bit_filter import build_filter, in_filter
from vaultkit.llm.storage import settled
from vaultkit.llm.tokens import range_hashes, text_pieces

LENGTH = 100
GRAM = 24
#: Bytes of segments that are sorted at once.
CHUNK = 4 << 20
#: Stands for a null id, which sorts after all others.
_NO_ID = (1 << 63) - 1

_PLACE = "doc_id long, text_key long, start long, windows long"


def _directly_sorted(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first `depth` bytes, eight at a time; only ties are looked at again."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    read = lambda at: words[at].copy().view(">u8").ravel().astype(np.uint64)
    places = places[np.argsort(read(places), kind="stable")]
    group = np.concatenate([[0], np.cumsum(np.diff(read(places)) != 0)]) if len(places) else places
    tied = np.arange(len(places))
    for skip in range(8, depth, 8):
        sizes = np.bincount(group, minlength=1)
        tied = tied[sizes[group] > 1]
        group = group[sizes[group] > 1]
        if not len(tied):
            break
        key = read(places[tied] + skip)
        order = np.lexsort((key, group))
        places[tied] = places[tied][order]
        group, key = group[order], key[order]
        group = np.concatenate([[0], np.cumsum((np.diff(group) != 0) | (np.diff(key) != 0))])
    return places


def suffix_array(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Places of all suffixes, sorted by at least their first `depth` bytes.

    Ends of strings must be marked by 0, which must be the last byte too. With a mask of `wanted` suffixes, the others
    appear only where the order of these follows from them.
    """
    n = len(text)
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.flatnonzero(text[1:] != text[:-1])
    following = np.searchsorted(change, np.arange(n - 1))
    smaller = np.zeros(n, bool)
    found = following < len(change)
    at = change[np.minimum(following, len(change) - 1)] if len(change) else np.zeros(n - 1, np.int64)
    smaller[:-1] = found & (text[np.minimum(at + 1, n - 1)] > text[np.minimum(at, n - 1)])
    smaller[text == 0] = True  # ends come first, in any order
    direct = np.flatnonzero(smaller)
    if wanted is not None:
        # The larger suffixes up to a directly sorted one follow from it; if none of them is wanted, nor is it.
        direct = direct[np.diff(np.cumsum(wanted)[direct], prepend=0) > 0]
    direct = _directly_sorted(text, direct, depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []
    for byte in range(256):
        # The larger suffixes of a bucket precede the directly sorted ones. Scanning the bucket in
        # order puts the predecessor of every suffix, if larger than it, at the end of its own bucket.
        rest = induced[byte]
        done = 0
        while done < len(rest):
            before = rest[done] - 1
            before = before[(before >= 0)]
            before = before[(text[before] == byte) & ~smaller[before]]
            if len(before):
                rest.append(before)
            done += 1
        bucket = np.concatenate([*rest, direct[cuts[byte]:cuts[byte + 1]]]) if rest else direct[cuts[byte]:cuts[byte + 1]]
        result.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & ~smaller[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        for part in np.split(before, np.flatnonzero(np.diff(first)) + 1) if len(before) else ():
            induced[text[part[0]]].append(part)
    return np.concatenate(result)


def shares_prefix(text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix has its first `length` bytes in common with the one before it in the list."""
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    same = np.arange(1, len(places))
    for skip in [*range(0, length - 8, 8), length - 8]:
        same = same[(words[places[same] + skip] == words[places[same - 1] + skip]).all(1)]
    shared = np.zeros(len(places), bool)
    shared[same] = True
    return shared


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each `width` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    return choose(values[:len(values) - width + reach], values[width - reach:])


def _minima(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all pieces of GRAM bytes; for each window the least of its own, its text, and whether it ends in that text."""
    grams = np.arange(len(data) - GRAM + 1)
    hashes = range_hashes(data, grams, grams + GRAM)
    least = _sliding(np.minimum, hashes, LENGTH - GRAM + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(least)]
    return hashes, least, text, np.arange(len(least)) + LENGTH <= bounds[text + 1]


def _segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each segment of several texts."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, least, text, inside = _minima(data, bounds)
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new & inside)
    counts = np.add.reduceat(inside.astype(np.int64), np.flatnonzero(new))
    return least[starts], starts, counts[counts > 0]


def _anchors(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Anchor hash of each place where an anchor stands; one segment has several if its text repeats itself."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    hashes, least, _, inside = _minima(data, bounds)
    # An anchor is the least of some window, and so equals the greatest of its windows' minima.
    edge = np.zeros(LENGTH - GRAM, np.uint64)
    return hashes[_sliding(np.maximum, np.concatenate([edge, np.where(inside, least, 0), edge]), LENGTH - GRAM + 1) == hashes]


def _repeated_anchors(docs: DataFrame) -> np.ndarray:
    """Filter of the anchors that stand in two places or more."""

    def run(batches):
        for batch in batches:
            for _, _, data, bounds in text_pieces(batch.column(0)):
                anchors, counts = np.unique(_anchors(data, bounds), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], names=["anchor", "n"])

    counts = docs.select("text").mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return build_filter(settled(counts.filter("n > 1").select("anchor"), "anchors"), "anchor")


def _shared_segments(docs: DataFrame) -> DataFrame:
    """Segments with a repeated anchor. Of equal ones in a piece only the earliest brings its bytes; the rest has null and is removed."""
    anchors = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs))

    def run(batches):
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, _, data, bounds in text_pieces(batch.column(2)):
                anchor, start, windows = _segments(data, bounds)
                met = in_filter(anchors.value, anchor.view(np.int64))
                anchor, start, windows = anchor[met], start[met], windows[met]
                text = np.searchsorted(bounds, start, side="right") - 1
                end, own = start + windows + LENGTH - 1, start - bounds[text]
                doc, key = ids[row + text], keys[row + text]
                content = range_hashes(data, start, end)
                order = np.lexsort((own, key, doc, content))
                first = np.r_[True, content[order][1:] != content[order][:-1]] if len(order) else np.zeros(0, bool)
                leader = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
                earlier = (doc[leader] < doc[order]) | ((key[leader] == key[order]) & (own[leader] < own[order]))
                repeats = np.zeros(len(order), bool)
                repeats[order] = earlier
                content = [None if r else data[a:b].tobytes() for r, a, b in zip(repeats, start.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (doc, key, own, windows, anchor.view(np.int64))] + [pa.array(content, pa.binary())],
                    names=["doc_id", "text_key", "start", "windows", "anchor", "content"])

    return docs.mapInArrow(run, f"{_PLACE}, anchor long, content binary")


def _copies(rows: dict[str, np.ndarray], contents: list[bytes]) -> np.ndarray:
    """Which segments equal an earlier one as a whole."""
    seen: dict[bytes, int] = {}
    first = np.array([seen.setdefault(c, i) for i, c in enumerate(contents)], dtype=np.int64)
    same_text = (rows["doc_id"] == rows["doc_id"][first]) & (rows["text_key"] == rows["text_key"][first])
    return (rows["doc_id"] > rows["doc_id"][first]) | (same_text & (rows["start"] > rows["start"][first]))


def _repeats(rows: dict[str, np.ndarray], contents: list[bytes]) -> np.ndarray:
    """(row, window) of all windows that an earlier one equals; rows come in order of anchor, document and start."""
    copy = _copies(rows, contents)
    if copy.any():
        # Whole copies need no sorting: all their windows go.
        copies, others = np.flatnonzero(copy), np.flatnonzero(~copy)
        found = _repeats({n: v[others] for n, v in rows.items()}, [contents[i] for i in others])
        found[:, 0] = others[found[:, 0]]
        windows = rows["windows"][copies]
        row = np.repeat(copies, windows)
        window = rows["start"][row] + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        return np.concatenate([found, np.stack([row, window], 1)])
    sizes = np.array([len(c) + 1 for c in contents])
    text = np.frombuffer(b"\xff".join([*contents, b""]), np.uint8) + np.uint8(1)  # so that 0 marks the ends
    first = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    begins_window = np.arange(len(text)) - first[row] < rows["windows"][row]
    places = suffix_array(text, LENGTH, begins_window)
    places = places[begins_window[places]]
    row = row[places]
    run = np.cumsum(~shares_prefix(text, places, LENGTH))
    order = np.lexsort((places, run))
    places, row, run = places[order], row[order], run[order]
    doc, key, at = rows["doc_id"][row], rows["text_key"][row], rows["start"][row] + places - first[row]
    head = np.r_[True, run[1:] != run[:-1]] if len(run) else np.zeros(0, bool)
    leader = np.maximum.accumulate(np.where(head, np.arange(len(run)), 0))
    again = np.zeros(len(run), bool)
    again[1:] = ~head[1:] & (doc[1:] == doc[:-1]) & (key[1:] == key[:-1]) & (at[1:] > at[:-1])
    removed = again | (doc[leader] < doc)
    return np.stack([row[removed], at[removed]], 1)


def _compared(segments: DataFrame) -> DataFrame:
    """Removed windows of segments that meet by their anchor."""

    def run(batches):
        names = ("doc_id", "text_key", "start", "windows", "anchor")
        held, contents, size = {n: np.zeros(0, np.int64) for n in names}, [], 0

        def flush(last: bool):
            nonlocal held, contents, size
            found = _repeats(held, contents)
            found = found[np.lexsort((found[:, 1], found[:, 0]))]
            cut = np.r_[True, (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) != 1)] if len(found) else np.zeros(0, bool)
            begin = np.flatnonzero(cut)
            row, windows = found[begin, 0], np.diff(np.r_[begin, len(found)])
            out = pa.RecordBatch.from_arrays([pa.array(x) for x in (held["doc_id"][row], held["text_key"][row], found[begin, 1], windows)],
                                             names=["doc_id", "text_key", "start", "windows"])
            # The next chunk may go on with the last anchor: what is not removed throughout stays to be compared with.
            gone = np.bincount(found[:, 0], minlength=len(contents)) >= held["windows"]
            stay = np.flatnonzero(~gone & (held["anchor"] == held["anchor"][-1])) if not last else np.zeros(0, np.int64)
            held, contents = {n: v[stay] for n, v in held.items()}, [contents[i] for i in stay]
            size = 0
            return out

        for batch in batches:
            packed = batch.column(5).to_pylist()
            lengths = np.cumsum([len(p) for p in packed])
            columns = {n: batch.column(i).to_numpy() for i, n in enumerate(names)}
            at = 0
            while at < len(packed):
                before = lengths[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(lengths, before + CHUNK - size)))
                held = {n: np.concatenate([held[n], columns[n][at:to]]) for n in names}
                contents += packed[at:to]
                size += int(lengths[to - 1] - before)
                at = to
                if size >= CHUNK * 0.9:
                    yield flush(False)
        if contents:
            yield flush(True)

    return (segments.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_key", "start")
            .select("doc_id", "text_key", "start", "windows", "anchor", "content").mapInArrow(run, _PLACE))


def _spans(starts: list[int], windows: list[int]) -> list[tuple[int, int]]:
    """Longest removed byte ranges."""
    spans: list[list[int]] = []
    for start, n in sorted(zip(starts, windows)):
        end = start + n + LENGTH - 1
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [(a, b) for a, b in spans]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What each document repeats of earlier text, byte by byte.

    A byte is removed if it lies in LENGTH bytes that also start earlier: in a document with a smaller id, or further
    up in the same one. Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes that stay) and
    spans (removed byte ranges). Null texts count as empty, null ids come last, and rows with one id don't remove each other's text.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    segments = settled(_shared_segments(docs), "segments")
    removed = segments.filter("content is null").select("doc_id", "text_key", "start", "windows").union(_compared(segments.filter("content is not null")))
    removed = settled(removed.groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows")), "repeats")
    changed = docs.sparkSession.sparkContext.broadcast(build_filter(removed, "text_key"))

    def prepare(batches):
        # Only texts that may lose something travel on.
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            travels = in_filter(changed.value, batch.column(1).to_numpy())
            plain = [(len(t), hashlib.sha256(t).hexdigest()) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([n for n, _ in plain], pa.int64()), pa.array([h for _, h in plain], pa.string()),
                 pa.compute.if_else(pa.array(travels), texts, pa.scalar(None, pa.binary()))],
                names=["doc_id", "text_key", "n_bytes", "sha256", "bytes"])

    def cut(batches):
        for batch in batches:
            rows = []
            for n, sha, data, starts, windows in zip(*(c.to_pylist() for c in batch.columns[1:])):
                spans = _spans(starts, windows) if starts else []
                if spans:
                    edges = [0, *(e for s in spans for e in s), n]
                    sha = hashlib.sha256(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))).hexdigest()
                rows.append((n, sum(b - a for a, b in spans), len(spans), sha, [{"start": a, "end": b} for a, b in spans]))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    prepared = docs.mapInArrow(prepare, "doc_id long, text_key long, n_bytes long, sha256 string, bytes binary")
    return (prepared.join(removed, ["doc_id", "text_key"], "left").select("doc_id", "n_bytes", "sha256", "bytes", "starts", "windows")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID))))
