"""Benchmark passages against a brute-force search of every window."""

import hashlib
import random
import re

from vaultkit.llm import decontamination
from vaultkit.llm.decontamination import contamination_report, remove_contamination


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(10, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.update([] if item is None else [str(item)])
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def cases():
    draw = random.Random(3)
    say = lambda n: " ".join(draw.choice("ab cd ef gh é12 ij".split()) for _ in range(n))
    items = [(i, say(draw.choice([2, 4, 9, 10, 11, 30]))) for i in range(12)] + [(90, None), (91, ""), (92, "..."), (None, say(12))]
    docs = [(i, say(draw.randint(0, 60))) for i in range(60)]
    docs += [(100, f"Start, {items[3][1].upper()}! end"), (101, None), (102, ""), (103, "x" * 100_000), (7, "ab"), (7, "ab"), (None, "cd ef"), (104, f"so {items[-1][1]} on")]
    return docs, items


def test_report_matches_brute_force(spark, documents, monkeypatch):
    docs, items = cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(((d, *expected(t, items)) for d, t in docs), key=str)
    for block_words in (100_000, 100):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        got = contamination_report(documents(docs), benchmark).drop("items").collect()
        assert sorted((tuple(r) for r in got), key=str) == want


def test_removal_cuts_passages_and_keeps_the_rest(spark, documents, prose):
    item = prose(25)
    unnamed = prose(15)
    benchmark = spark.createDataFrame([(1, item), (None, unnamed)], "item_id long, text string")
    clean = prose(40)
    docs = documents([(1, f"{clean}. {item}! {clean}"), (2, clean), (3, item), (4, None), (5, ""), (6, unnamed)])
    kept = remove_contamination(docs.withColumn("carried_words", docs.doc_id), benchmark)
    assert kept.columns == [*docs.columns, "carried_words"]
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {1, 2, 4, 5}
    assert rows[1].text == f"{clean}. \n! {clean}" and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == clean and rows[4].text is None
    assert not contamination_report(kept, benchmark).filter("contaminated").count()


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(documents([]), none).count() == 0
    assert contamination_report(documents([(1, "a b")]), none).filter("contaminated").count() == 0
