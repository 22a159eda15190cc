"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from vaultkit.llm import near_duplicates
from vaultkit.llm.near_duplicates import keep_one_of_each
from vaultkit.llm.near_duplicates import near_duplicates as find


def expected(rows, width):
    sets = []
    for _, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall("[^ \t\n\x0b\x0c\r]+", lower)
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((d, len(sets[i]), least[group[i]], d == least[group[i]]) for i, (d, _) in enumerate(rows))


def test_groups_match_all_pairs(spark, documents, prose, monkeypatch):
    draw = random.Random(5)
    rows = [(i, prose(draw.randint(1, 80))) for i in range(60)]
    for origin in range(0, 60, 6):  # copies of copies, with a few words changed
        text = rows[origin][1]
        for _ in range(12):
            words = text.split(" ")
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = prose(1)
            rows.append((1000 - len(rows), " ".join(words)))
            text = draw.choice([text, rows[-1][1]])
    rows += [(2000, None), (2001, ""), (2002, " "), (2003, "one"), (2004, "ONE"), (2005, prose(20_000))]
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)  # so that clusters take several blocks
    got = find(documents(rows), width=2).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, 2)


def test_one_of_each_group_stays(spark, documents, prose):
    text = prose(50)
    rows = [(5, text), (3, text), (3, text), (9, text + " more"), (4, None), (6, ""), (None, "solo one two"), (7, prose(30))]
    docs = documents(rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 6, 7, None]
    assert keep_one_of_each(documents([])).count() == 0


def test_rows_with_equal_or_missing_ids_count_by_themselves(spark, documents, prose):
    a, b, c, d = (prose(40) for _ in range(4))
    rows = [(2, a), (3, a), (3, b), (5, b), (None, c), (None, d), (None, a), (8, None), (8, None), (None, "")]
    kept = keep_one_of_each(documents(rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [(2, a), (3, b), (None, c), (None, d), (8, None), (8, None), (None, "")], key=str)


@pytest.mark.parametrize("documents_in_all", [1_000, 3_000_000, 50_000_000])
def test_trees_bring_pairs_together_at_any_size(spark, documents_in_all):
    depth, length, trees = near_duplicates.forest(documents_in_all, 80)
    assert near_duplicates.missed(0.8, depth, length, trees) <= 1e-4
    # Made-up signatures of pairs that agree in each token with a probability of 0.8.
    draw, pairs = np.random.default_rng(1), 5_000
    one = draw.integers(0, 1 << 32, (pairs, length), dtype=np.uint32)
    other = np.where(draw.random((pairs, length)) < 0.8, one, draw.integers(0, 1 << 32, (pairs, length), dtype=np.uint32))
    rows = [(i, s.tobytes()) for i, s in enumerate(np.concatenate([one, other]))]
    nodes = near_duplicates._tree_nodes(spark.createDataFrame(rows, "key long, signature binary"), depth, length, trees).toPandas()
    met = nodes.assign(pair=nodes.key % pairs).drop_duplicates().groupby(["node", "pair"]).size()
    assert pairs - met[met > 1].index.get_level_values("pair").nunique() <= 4
