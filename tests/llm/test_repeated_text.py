"""Repeated passages against a search of every 100-byte string."""

import hashlib
import random

import numpy as np
import pytest

from vaultkit.llm import repeated_text
from vaultkit.llm.repeated_text import repeated_passages, suffix_array


def expected(rows):
    order = sorted({(float("inf") if d is None else d, t or "") for d, t in rows})
    least, out = {}, {}
    for d, t in order:
        data = t.encode()
        for i in range(len(data) - 99):
            least.setdefault(data[i:i + 100], d)
    for d, t in order:
        data, own, gone = t.encode(), set(), bytearray(len(t.encode()))
        for i in range(len(data) - 99):
            s = data[i:i + 100]
            if least[s] < d or s in own:
                gone[i:i + 100] = b"\1" * 100
            own.add(s)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[d, t] = len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
    return sorted(((d, *out[float("inf") if d is None else d, t or ""]) for d, t in rows), key=str)


@pytest.mark.parametrize("chunk", [4 << 20, 3000])
def test_matches_brute_force(spark, documents, prose, monkeypatch, chunk):
    monkeypatch.setattr(repeated_text, "CHUNK", chunk)
    draw = random.Random(2)
    shared = [prose(draw.choice([15, 25, 60])) + " é" for _ in range(6)]
    rows = [(i, " ".join(draw.choice([prose(10), draw.choice(shared)]) for _ in range(draw.randint(0, 6)))) for i in range(80)]
    rows += [(200 + i, rows[5][1] + shared[0]) for i in range(30)] + [(300, "a" * 500), (301, "a" * 130 + "\0" * 120), (302, "\0" * 150)]
    rows += [(400, None), (401, ""), (None, shared[1]), (7, rows[7][1]), (7, rows[7][1]), (7, shared[2] * 2), (500, prose(20_000))]
    assert sorted((tuple(r) for r in repeated_passages(documents(rows)).drop("spans").collect()), key=str) == expected(rows)


def test_text_that_repeats_only_itself(spark, documents):
    rows = [(1, "abcdefg " * 50), (2, "=" * 400), (3, "one line of a table | " * 9)]
    assert sorted((tuple(r) for r in repeated_passages(documents(rows)).drop("spans").collect()), key=str) == expected(rows)


def test_suffix_array_is_sorted():
    draw = random.Random(1)
    for _ in range(200):
        text = b"".join(bytes(draw.choice(b"aab") for _ in range(draw.randint(0, 25))) + b"\0" for _ in range(4))
        places = suffix_array(np.frombuffer(text, np.uint8), 16)
        starts = [text[p:text.index(b"\0", p) + 1][:16] for p in places]
        assert sorted(places.tolist()) == list(range(len(text))) and starts == sorted(starts)
        wanted = np.array([draw.random() < 0.3 for _ in text])
        some = suffix_array(np.frombuffer(text, np.uint8), 16, wanted)
        starts = [text[p:text.index(b"\0", p) + 1][:16] for p in some]
        assert set(np.flatnonzero(wanted)) <= set(some.tolist()) and len(set(some.tolist())) == len(some) and starts == sorted(starts)


def test_empty_table(spark, documents):
    assert repeated_passages(documents([])).count() == 0
