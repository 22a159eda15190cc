"""WARC archives of web pages, written by Spark and read in parallel from any place in a file.

The format has no marks that cannot also stand in a page: a record says how long it is, and the next one begins behind it. A task
that starts in the middle of a file therefore only knows places where a record may begin. Each task follows the lengths from every
such place to the end of its part of the file. Pointer jumping from the start of each file then tells which places are reached over
all parts; whatever else looks like a record is text within a page.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultkit.llm.storage import settled
from vaultkit.session import new_work_root

MAGIC = "WARC/1."
#: Parts files at places where a record may begin. No part of it repeats its start, which Hadoop's line reader needs.
_MARK = "\n" + MAGIC
_BLANK = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this many bytes are stored again each time.
LEAST_REVISIT = 1000

PLACES = "file string, block long, at long, size long, next long, exit long, tail long"
OWNERS = "file string, block long, at long, owner long, place long"


# ------------------------------------------------------------------ writing

def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_revisit: int = LEAST_REVISIT) -> None:
    """Write one record for each row of (page_id, url, html) as WARC files in a new folder.

    Of pages with equal html of at least `least_revisit` bytes, the one with the largest page_id is stored as a response; the others
    become revisit records that refer to it and hold no html. A null html counts as empty, a missing url leaves its field out, and
    white space in a url is written as %20. Rows that share the largest id are all stored. A row without an id can only be a revisit
    if another has one. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    given = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    # One row for each repeated payload. Stored, its size is known, and Spark broadcasts it only if it is small.
    repeated = settled(given.filter(F.col("bytes") >= least_revisit).groupBy("digest")
                       .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "repeated")
    judged = given.join(repeated, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(_BLANK))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    fields = F.concat_ws(
        "\r\n", F.lit(MAGIC + "1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _page_uri(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\s\x00-\x1f\x7f]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), _page_uri(F.col("original")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    # The blank lines that end a record are the writer's line separator.
    judged.select(F.concat(fields, F.lit(_BLANK), block)).write.option("lineSep", _BLANK).text(path)


# ------------------------------------------------------------------ reading

def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """Runs of rows that come from one part of a file."""
    for batch in batches:
        key = [batch.column("file").dictionary_encode().indices.to_numpy(), batch.column("block").to_numpy()]
        edges = [0, *(np.flatnonzero((np.diff(key[0]) != 0) | (np.diff(key[1]) != 0)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.column("file")[start].as_py(), int(key[1][start]), batch.slice(start, end - start)


def _places(block: int, size: np.ndarray, before: int) -> np.ndarray:
    """Where the records would begin, counted from the first mark of the part."""
    at = before + np.cumsum(size) - size - len(MAGIC)
    if block == 0 and before == 0 and len(at):
        at[0] = 0
    return at


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the lengths from each place to the end of its part of the file."""

    def followed(file: str, block: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        size = np.concatenate([p.column("size").to_numpy() for p in parts])
        extent = np.concatenate([p.column("extent").to_numpy() for p in parts])  # 0: no record
        at, good = _places(block, size, 0), extent > 0
        follows = np.cumsum(size) - size + extent
        successor = np.minimum(np.searchsorted(at, follows), len(at) - 1)
        inside = good & good[successor] & (at[successor] == follows)
        leaves, tail = follows.copy(), at.copy()
        for i in np.flatnonzero(inside)[::-1].tolist():
            leaves[i], tail[i] = leaves[successor[i]], tail[successor[i]]
        known = lambda values: pa.array(values, mask=~good)
        return pa.record_batch({"file": pa.array([file] * len(at), pa.string()), "block": np.full(len(at), block), "at": at, "size": size,
                                "next": known(follows), "exit": known(leaves), "tail": known(tail)})

    at_hand, parts = None, []
    for file, block, rows in _by_split(batches):
        if at_hand != (file, block) and parts:
            yield followed(*at_hand, parts)
            parts = []
        at_hand = file, block
        parts.append(rows)
    if parts:
        yield followed(*at_hand, parts)


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each piece's place to it."""
    at_hand, before = None, 0
    for file, block, rows in _by_split(batches):
        before = before if at_hand == (file, block) else 0
        at_hand = file, block
        size = pc.binary_length(rows.column("piece")).to_numpy().astype(np.int64) + len(_MARK)
        yield pa.record_batch({"file": rows.column("file"), "block": rows.column("block"), "at": _places(block, size, before), "piece": rows.column("piece")})
        before += int(size.sum())


def _owners(key: tuple, part: pa.Table) -> pa.Table:
    """Pieces that are no record of their own, with the record they belong to (null: none), and those records."""
    part = part.sort_by("at")
    at, follows = part.column("at").to_numpy(), part.column("next").fill_null(-1).to_numpy()
    one = {n: part.column(n)[0].as_py() for n in ("base", "entry", "before", "before_exit", "before_block", "before_at")}
    index, chain = dict(zip(at.tolist(), range(len(at)))), []
    i = index.get(one["entry"])
    while i is not None and follows[i] >= 0:
        chain.append(i)
        i = index.get(int(follows[i]))
    chain = np.array(chain, np.int64)
    last = np.searchsorted(at[chain], at, "right") - 1
    rows = []
    for i in np.flatnonzero((last < 0) | (at != at[chain][last]) if len(chain) else last < 0).tolist():
        place = one["base"] + int(at[i])
        if last[i] >= 0:
            o = chain[last[i]]
            owner = one["base"] + int(at[o]) if at[i] < follows[o] else None
            rows.append((int(at[o]), owner, owner) if owner is not None else None)
        else:
            owner = one["before"] if one["before"] is not None and place < one["before_exit"] else None
            if owner is not None:
                rows.append((one["before_at"], owner, owner, one["before_block"]))
        rows.append((int(at[i]), owner, place))
    rows = sorted({(key[0].as_py(), r[3] if len(r) > 3 else key[1].as_py(), *r[:3]) for r in rows if r}, key=str)
    return pa.table({n: pa.array([r[i] for r in rows], pa.string() if n == "file" else pa.int64())
                     for i, n in enumerate(("file", "block", "at", "owner", "place"))})


def _entries(places: DataFrame) -> DataFrame:
    """Places at which the chain from a file's start enters a part of the file."""
    key = ["file", "at"]
    good = places.filter(F.col("exit").isNotNull())
    nodes = settled(good.join(good.select("file", F.col("exit").alias("at")).distinct(), key, "left_semi")
                    .unionByName(good.filter(F.col("at") == 0)).dropDuplicates(key), "archive-entries")
    reached, jumps = nodes.filter(F.col("at") == 0).select(*key), nodes.select(*key, F.col("exit").alias("to"))
    while True:  # each round doubles the distance
        new = settled(reached.join(jumps, key).select("file", F.col("to").alias("at"))
                      .join(nodes.select(*key), key, "left_semi").join(reached, key, "left_anti"), "archive-reached")
        if new.isEmpty():
            return nodes.join(reached, key, "left_semi")
        reached = settled(reached.unionByName(new), "archive-reached")
        further = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = settled(jumps.join(further, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "archive-jumps")


def _field(header: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(header, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def _after(text: Column, header: Column) -> Column:
    return F.substring(text.cast("binary"), F.octet_length(header) + len(_BLANK) + 1, F.octet_length(text))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of uncompressed WARC files: record_id, record_type, target_uri, refers_to, payload_digest, http_header, payload (binary).

    Files are read in parts of any size. A record counts if the chain of lengths from the file's start leads to it, so text in a
    page that looks like a record is left in the page. Behind a damaged record nothing can be trusted: the rest of its file is left
    out, and so is a record that the file's end cuts off. Fields that a record lacks are null. An archive without records gives none.
    """
    lines = (spark.read.option("lineSep", _MARK).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"))
    first = F.col("value").startswith(MAGIC) & (F.col("block") == 0)
    header = F.substring_index("value", _BLANK, 1)
    length = F.regexp_extract(header, r"(?i)\r\ncontent-length:[ \t]*([0-9]{1,18})", 1).try_cast("long")
    record = (first | F.col("value").rlike(r"^[0-9]\r\n")) & (F.octet_length(header) < F.octet_length("value"))
    extent = F.when(record, F.octet_length(header) + length + 2 * len(_BLANK))
    slim = lines.select("file", "block", (F.octet_length("value") + len(_MARK)).cast("long").alias("size"), F.coalesce(extent, F.lit(0).cast("long")).alias("extent"))
    found = settled(slim.mapInArrow(_chains, PLACES), "archive-places")

    # Offsets within a part become offsets within the file: one row for each part.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = settled(found.groupBy("file", "block").agg(F.sum("size").alias("size"))
                    .select("file", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base")), "archive-parts")
    shifted = lambda *names: {n: F.col(n) + F.col("base") for n in names}
    entries = _entries(found.join(parts, ["file", "block"]).withColumns(shifted("at", "exit", "tail")).select("file", "block", "base", "at", "exit", "tail"))
    entered = parts.join(entries.select("file", "block", F.col("at").alias("entry"), "exit", "tail"), ["file", "block"], "left")
    last = lambda c: F.last(c, ignorenulls=True).over(earlier)
    known = F.col("entry").isNotNull()
    context = entered.select(
        "file", "block", "base", (F.col("entry") - F.col("base")).alias("entry"), last(F.col("tail")).alias("before"), last(F.col("exit")).alias("before_exit"),
        last(F.when(known, F.col("block"))).alias("before_block"), last(F.col("tail") - F.col("base")).alias("before_at"))
    owners = settled(found.select("file", "block", "at", "next").join(context, ["file", "block"]).groupBy("file", "block")
                     .applyInArrow(_owners, OWNERS).distinct(), "archive-owners")

    pieces = lines.select("file", "block", F.col("value").cast("binary").alias("piece")).mapInArrow(_located, "file string, block long, at long, piece binary")
    judged = pieces.join(owners.withColumn("inner", F.lit(True)), ["file", "block", "at"], "left").withColumn("piece", F.col("piece").cast("string"))
    joined = (judged.filter(F.col("owner").isNotNull()).groupBy("file", "owner")
              .agg(F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"))
              .select(F.array_join(F.transform("pieces", lambda p: p["piece"]), _MARK).alias("record")))
    records = judged.filter(F.col("inner").isNull()).select(F.col("piece").alias("record")).unionByName(joined)

    header = F.substring_index("record", _BLANK, 1)
    records = records.select(header.alias("header"), _after(F.col("record"), header).alias("rest"))
    length = _field(F.col("header"), "Content-Length").cast("long")
    records = (records.withColumn("length", length).filter(F.octet_length("rest") >= F.col("length"))
               .withColumn("block", F.substring("rest", F.lit(1), F.col("length").cast("int")).cast("string")))
    is_http = F.coalesce(_field(F.col("header"), "Content-Type").startswith("application/http"), F.lit(False))
    http = F.when(is_http, F.substring_index("block", _BLANK, 1))
    return records.select(
        _field(F.col("header"), "WARC-Record-ID").alias("record_id"), _field(F.col("header"), "WARC-Type").alias("record_type"),
        _field(F.col("header"), "WARC-Target-URI").alias("target_uri"), _field(F.col("header"), "WARC-Refers-To").alias("refers_to"),
        _field(F.col("header"), "WARC-Payload-Digest").alias("payload_digest"), http.alias("http_header"),
        F.when(is_http, _after(F.col("block"), http)).otherwise(F.col("block").cast("binary")).alias("payload"))


def archived_pages(pages: DataFrame, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Write pages to archives in the shared work folder, read them back, and describe every record.

    Returns page_id, payload_bytes, payload_digest (hex SHA-1), record_type and refers_to. Length and digest are taken from the
    stored html; for a revisit, which has none, from its fields. Odd rows fare as in `write_archives`.
    """
    path = new_work_root(pages.sparkSession, "archives")
    write_archives(pages, path, least_revisit)
    page = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]*)>", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return read_archives(pages.sparkSession, path).select(
        page("record_id").alias("page_id"),
        F.when(revisit, _field(F.col("http_header"), "Content-Length").cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
