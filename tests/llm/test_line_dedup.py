"""Near-equal lines against the edit distance of all pairs."""

import random

from vaultkit.llm.line_dedup import repeated_lines


def near(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 4 or max(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return len(a) >= 5 and sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_matches_all_pairs(spark, documents, prose):
    draw = random.Random(4)
    base, texts = [prose(draw.randint(1, 14)).split() for _ in range(25)], []
    for _ in range(50):
        lines = []
        for _ in range(draw.randint(0, 5)):
            words = list(draw.choice(base))
            for _ in range(draw.randint(0, 2)):
                at = draw.randrange(len(words) + 1)
                words[at:at + draw.randint(0, 1)] = draw.choice([[], ["new"], ["other"]])
            lines.append("  ".join(words).upper())
        texts.append("\n".join(lines))
    rows = [*enumerate(texts), (100, None), (101, ""), (102, "\n \n"), (None, texts[3]), (103, "a " * 30_000), (103, "a " * 30_000)]
    seen, want = [], {}
    for d, t in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        if d in want:
            continue
        lines = [(i, x.lower().split()) for i, x in enumerate((t or "").split("\n")) if x.split()]
        gone = []
        for i, words in lines:
            if any(near(words, s) for s in seen):
                gone.append(i)
            seen.append(words)
        want[d] = (len(lines), gone)
    got = {r.doc_id: (r.n_lines, r.removed) for r in repeated_lines(documents(rows)).collect()}
    assert got == want
    assert repeated_lines(documents([])).count() == 0
