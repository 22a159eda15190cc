"""Which tokens of two tokenizers cover the same bytes, text by text.

Both tokenizers cut the same bytes. Two dictionaries lead from the byte offset at which a token ends to the token's place; the
offsets that both hold cut the two id lists into groups that cover the same bytes. Within a group, tokens whose byte ranges overlap
are linked. How many documents hold a link tells which token of the second tokenizer stands for one of the first.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultkit.llm.storage import settled

#: How a byte-level vocabulary splits text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Link counts that are broadcast at most, about 50 MB; rarer links are joined by a shuffle.
MOST_FREQUENT = 1_000_000
_B_BITS = 32
_BATCH_CHARS = 1 << 20
_MOST_WORDS = 500_000
#: Stands for a space in sentencepiece models.
_SPACE = "\u2581"
#: Pieces that begin at a space after something else than white space.
_WORD = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*|\s+")

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<pair:long,times:int>>"


def _byte_alphabet() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next one from U+0100."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(0x100)
    return {chr(b if b in prints else next(others)): b for b in range(0x100)}


class Tokenizer(NamedTuple):
    """Encodes texts that begin with a space, and holds the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: list[bytes]
    words_apart: bool  # no token goes on from a word into the space after it, so words can be encoded one by one


@lru_cache(maxsize=2)
def byte_level_bpe(path: str) -> Tokenizer:
    """A byte-level BPE vocabulary from its tokenizer.json."""
    import tiktoken
    from tokenizers import Tokenizer as JsonTokenizer

    with open(path, encoding="utf-8") as f:
        described = json.load(f)
    special = {t["content"] for t in described.get("added_tokens", [])}
    vocabulary, alphabet = described["model"]["vocab"], _byte_alphabet()
    ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("byte_level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    slow = JsonTokenizer.from_file(path)
    slow.encode_special_tokens = True
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    # The fast splitter can give up on very long runs of white space.
    encode = lambda t: fast.encode_ordinary(t) if len(t) < 100_000 else slow.encode(t, add_special_tokens=False).ids
    return Tokenizer(lambda texts: list(map(encode, texts)), table, True)


@lru_cache(maxsize=2)
def sentence_pieces(path: str) -> Tokenizer:
    """A sentencepiece model with byte fallback, which itself puts a space in front of the text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    table = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace(_SPACE, " ").encode()
             for i, p in enumerate(pieces)]
    return Tokenizer(lambda texts: model.encode([t[1:] for t in texts], num_threads=1), table, not any(_SPACE in p.lstrip(_SPACE) for p in pieces))


def overlaps(a: list[int], b: list[int], bytes_a: list[bytes], bytes_b: list[bytes]) -> list[int]:
    """Pairs of ids whose byte ranges overlap, in two id lists that cover the same bytes; a pair is one number."""
    if len(a) == 1 or len(b) == 1:
        return [x << _B_BITS | y for x in a for y in b]
    found, i, j, end_a, end_b = [], 0, 0, len(bytes_a[0]), len(bytes_b[0])
    while True:
        found.append(a[i] << _B_BITS | b[j])
        done_a, done_b = end_a <= end_b, end_b <= end_a
        if done_a:
            i += 1
            if i == len(a):
                return found
            end_a += len(bytes_a[i])
        if done_b:
            j += 1
            end_b += len(bytes_b[j])


class Alignment(NamedTuple):
    """Token counts, groups and links of a text or a piece of it."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: list[int]


NO_TOKENS = Alignment(0, 0, 0, "", [])


def align(text: str, a: list[int], b: list[int], first: Tokenizer, second: Tokenizer) -> Alignment | None:
    """Align a text's ids by both tokenizers, or return None if one of them has changed the text."""
    data, bytes_a, bytes_b = text.encode(), [*map(first.token_bytes.__getitem__, a)], [*map(second.token_bytes.__getitem__, b)]
    if b"".join(bytes_a) != data or b"".join(bytes_b) != data:
        return None
    ends_a = dict(zip(accumulate(map(len, bytes_a)), count(1)))
    ends_b = dict(zip(accumulate(map(len, bytes_b)), count(1)))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        k, m = ends_a[end], ends_b[end]
        if k - i == m - j == 1:
            groups.append(f"{a[i]}|{b[j]}")
            links.append(a[i] << _B_BITS | b[j])
        else:
            groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            links += overlaps(a[i:k], b[j:m], bytes_a[i:k], bytes_b[j:m])
        i, j = k, m
    return Alignment(len(a), len(b), len(groups), ";".join(groups), links)


class Aligner:
    """Aligns texts word by word and remembers the words."""

    def __init__(self, first: Tokenizer, second: Tokenizer):
        self.tokenizers = first, second
        self.words: dict[str, Alignment | None] = {}

    def _align(self, texts: list[str]) -> list[Alignment | None]:
        return [align(*each, *self.tokenizers) for each in zip(texts, *(t.encode(texts) for t in self.tokenizers))]

    def _by_word(self, words: list[str]) -> list[Alignment | None]:
        if len(self.words) > _MOST_WORDS:
            self.words.clear()
        if new := [w for w in {*words} if w not in self.words]:
            self.words |= zip(new, self._align(new))
        return list(map(self.words.__getitem__, words))

    def __call__(self, text: str | None) -> Alignment:
        if not text:
            return NO_TOKENS
        text = " " + text
        if all(t.words_apart for t in self.tokenizers):
            parts = self._by_word(_WORD.findall(text))
            if None not in parts:
                n_a, n_b, n_groups, groups, links = zip(*parts)
                return Alignment(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), list(chain.from_iterable(links)))
        return self._align([text])[0] or NO_TOKENS


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(byte_level_bpe(path_a), sentence_pieces(path_b))


def _aligned(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups", pa.string()), ("links", pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int32())])))])
    aligner = _aligner(path_a, path_b)  # kept for the worker's next task

    def batch(rows: list[tuple], links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        pairs, times = zip(*links)
        starts = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
        found = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times).astype(np.int32))], ["pair", "times"])
        return pa.record_batch([*(pa.array(c, f.type) for c, f in zip(zip(*rows), schema)), pa.ListArray.from_arrays(starts, found)], schema=schema)

    for given in batches:
        rows, links, size = [], [], 0
        for row, doc_id, text in zip(*(c.to_pylist() for c in given.columns)):
            found = aligner(text)
            rows.append((row, doc_id, found.n_a, found.n_b, found.n_groups, len(found.links), found.groups))
            links.append(np.unique(np.array(found.links, np.int64), return_counts=True))
            size += len(text or "")
            if size > _BATCH_CHARS:
                yield batch(rows, links)
                rows, links, size = [], [], 0
        if rows:
            yield batch(rows, links)


def align_tokens(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Every document's token groups and links between two tokenizers.

    `path_a` is a byte-level BPE's tokenizer.json, `path_b` a sentencepiece model; every executor needs both files. `groups` reads
    ``a1,a2|b1;a3|b2,b3``: ids of the first and of the second tokenizer in order. `links` holds each linked id pair
    (``id_a << 32 | id_b``) with the times that it occurs. Special tokens' strings count as plain text.

    A text that is null or empty, or that a tokenizer changes, has no tokens: zeros, an empty text and no links. Rows that share an
    id, or have none, each get a row of their own (`row` numbers them). Other columns are ignored.
    """
    return (documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
            .mapInArrow(lambda batches: _aligned(batches, path_a, path_b), T._parse_datatype_string(ALIGNED)))


def link_counts(links: DataFrame) -> DataFrame:
    """In how many documents each pair is linked, and whether no other pair of its first id is in more."""
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    id_a = F.shiftright("pair", _B_BITS)
    # One row for each id of the first vocabulary.
    highest = counts.groupBy(id_a.alias("id_a")).agg(F.max("documents").alias("highest"))
    return counts.join(highest, id_a == F.col("id_a")).select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def _broadcast_from(counts: DataFrame, most: int) -> int:
    """The least power of two so that at most `most` pairs are linked in that many documents."""
    sizes = {r["power"]: r["count"] for r in counts.groupBy(F.floor(F.log2("documents")).alias("power")).count().collect()}
    power = max(sizes, default=0) + 1
    while power > 0 and sum(n for p, n in sizes.items() if p >= power - 1) <= most:
        power -= 1
    return 1 << power


def alignment_report(documents: DataFrame, path_a: str | None = None, path_b: str | None = None, most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """Every document's counts of tokens, groups and links, and how common its links are in all documents.

    `n_best` counts the links whose pair is in as many documents as any pair of its first id, `count_sum` adds up the number of
    documents over all links, and `groups_sha256` is the hash of the groups ('' without tokens). Paths default to the files in
    the folder TOKENIZER_DIR. Odd rows fare as in `align_tokens`.

    Frequent pairs, which nearly every document holds, are broadcast, never more than `most_frequent`; the rest is joined by pair.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned = align_tokens(documents, path_a or f"{folder}/byte_bpe_50k.json", path_b or f"{folder}/piece_bpe_32k.model")
    # Texts are encoded once: what follows reads the stored links.
    stored = settled(aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups"), "aligned")
    links = stored.select("row", F.inline("links"))
    counts = settled(link_counts(links), "link-counts")
    least = _broadcast_from(counts, most_frequent)
    frequent, rare = counts.filter(F.col("documents") >= least), counts.filter(F.col("documents") < least)
    looked_up = links.join(F.broadcast(frequent), "pair", "left")
    sums = [F.sum(F.col("times") * F.col("documents")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")]
    parts = looked_up.filter(F.col("documents").isNotNull()).groupBy("row").agg(*sums)
    if not rare.isEmpty():
        parts = parts.unionByName(looked_up.filter(F.col("documents").isNull()).select("row", "pair", "times").join(rare, "pair").groupBy("row").agg(*sums))
        parts = parts.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return stored.drop("links").join(parts, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
