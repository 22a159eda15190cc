"""Mixing, sharding and quality rules against brute force and their promises."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vaultkit.llm import mixing, quality_rules, sharding

SPACE = "[ \t\n\x0b\x0c\r]+"


@pytest.fixture
def odd_rows(prose):
    rows = [(i, prose(5 + i % 90), f"s{i % 7}" if i % 3 else "big") for i in range(600)]
    rows += [(1000 + i, rows[3][1], "big") for i in range(60)]
    return rows + [rows[7], rows[7], (2000, None, None), (2001, "", "é"), (None, "a b", None), (2002, " x " * 20_000, "s2")]


def test_mix_reaches_targets(spark, documents, odd_rows):
    docs = documents(odd_rows)
    rows = mixing.mixing_report(docs).collect()
    assert len(rows) == len(odd_rows)
    size = lambda t: len(re.findall("[^ \t\n\x0b\x0c\r]+", t or ""))
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((d, size(t)) for d, t, _ in odd_rows)
    sizes = Counter()
    for _, t, s in odd_rows:
        sizes[s] += size(t)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, target, capped = sum(sizes.values()), {}, set()
    while True:  # share out again whatever is above three times a source's size
        left = total - sum(3 * sizes[s] for s in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / sum(weight[o] for o in order if o not in capped) for s in order}
        above = {s for s in order if s not in capped and target[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    source = {(d, size(t)): s for d, t, s in odd_rows}
    taken, largest = Counter(), Counter()
    for r in rows:
        s = source[r.doc_id, r["size"]]
        assert r.source_size == sizes[s] and abs(r.target - target[s]) < 1e-6 * total + 1e-6
        assert 0 <= r.taken <= 3 * r["size"]
        taken[s] += r.taken
        largest[s] = max(largest[s], r["size"])
    assert all(abs(taken[s] - target[s]) <= max(largest[s], 0.02 * target[s]) for s in order)
    mixed = mixing.mix(docs.withColumn("size", F.lit("kept")))
    assert mixed.columns == [*docs.columns, "size"]
    assert Counter(r.doc_id for r in mixed.collect() if len(r.text or "") > 1) == +Counter(
        {d: sum(r.taken // r["size"] for r in rows if r.doc_id == d and r["size"]) for d in {r.doc_id for r in rows}})


def test_shards_are_even_and_keep_copies_together(spark, documents, odd_rows):
    docs = documents(odd_rows)
    sharded = sharding.assign_shards(docs, 8)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert Counter(tuple(r)[:-2] for r in sharded.collect()) == Counter(map(tuple, docs.collect()))
    rows = sharding.manifest(sharded).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(odd_rows) and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter(
        (d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t, _ in odd_rows)
    copies = zlib.crc32(odd_rows[3][1].encode())
    assert len({r.shard for r in rows if r.text_crc32 == copies}) <= 2


def test_links_turned_down_by_a_full_shard_move_on(spark, monkeypatch):
    # All small links ask together, so a shard with room for some of them admits none.
    monkeypatch.setattr(sharding, "PARTS", 1)
    links = {"large": 90, **{f"pair {i}": 2 for i in range(40)}}
    nodes = [(n, link) for n, link in enumerate(link for link, size in links.items() for _ in range(size))]
    homes = sharding.propagate(spark.createDataFrame(nodes, "node long, link string"), [100, 100]).collect()
    filled = Counter()
    for link, shard in homes:
        filled[shard] += links[link]
    assert sorted(link for link, _ in homes) == sorted(links) and max(filled.values()) <= 100


def test_groups_larger_than_a_shard_leave_others_whole(spark, documents):
    # Made-up texts: two groups that need several shards each, one that nearly fills a shard, and pairs.
    texts = ["large"] * 900 + ["larger"] * 1100 + ["medium"] * 240 + [f"pair {i // 2}" for i in range(2000)] + [f"single {i}" for i in range(760)]
    shards = defaultdict(set)
    for r in sharding.assign_shards(documents(list(enumerate(texts))), 20).collect():
        shards[r.text].add(r.shard)
    assert {t for t, found in shards.items() if len(found) > 1} == {"large", "larger"}


def test_rule_counts_match_brute_force(spark, documents, odd_rows, prose):
    line = prose(12)
    texts = [line + "\n" + line + "\n \n\n" + prose(9), "a " * 50, "SHOUT!! " * 3 + "é#*| $%&<>", f"{prose(30)} {line} {prose(5)} {line}"]
    rows = [*odd_rows, *((5000 + i, t, "x") for i, t in enumerate(texts))]

    def counts(text):
        text = text or ""
        words = [w for w in re.split(SPACE, text) if w]
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
                len(words) < 20 or 100 * len(repeated) > 30 * len(words))

    got = quality_rules.judge(documents(rows)).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == Counter(
        (d, *counts(t)) for d, t, _ in rows)
    assert not any(r.kept and r.base_failed for r in got)


def test_empty_table(spark, documents):
    none = documents([])
    assert mixing.mixing_report(none).count() == mixing.mix(none).count() == 0
    assert sharding.assign_shards(none).count() == quality_rules.judge(none).count() == 0
