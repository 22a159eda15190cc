import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from vaultkit.llm.token_alignment import alignment_report, byte_level_bpe, overlaps

FOLDER = os.environ["TOKENIZER_DIR"]

# Made-up texts: several scripts, strings of special tokens, odd white space, characters that one tokenizer changes.
TEXTS = ["The quick brown fox, the fox.", "  two spaces\n\nand lines \n", "<|endoftext|> and <s> are text", "naïve café — 漢字 🙂",
         "a▁b", "nul \x00 byte", "", None, " ", "the fox the fox", "12345 abc's", "x" * 3000, "unbelievablyantidisestablished"]


def brute_force(texts):
    """Token ranges compared pair by pair, with the tokenizers' own decoders of bytes."""
    first, table = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), byte_level_bpe(f"{FOLDER}/byte_bpe_50k.json").token_bytes
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [table[i] for i in a], [piece(i) for i in b]
        if not text or b"".join(parts[1]) != (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        spans = [[(sum(map(len, p[:n])), sum(map(len, p[:n + 1]))) for n in range(len(p))] for p in parts]
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e] if len(a) < 2000 else None
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [",".join(str(x) for x, (s, e) in zip(a, spans[0]) if low < e <= high) + "|" + ",".join(str(y) for y, (s, e) in zip(b, spans[1]) if low < e <= high)
                  for low, high in zip([0, *cuts], cuts)]
        rows.append((a, b, groups, links))
    counts = Counter(pair for *_, links in rows for pair in set(links))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for a, b, groups, links in rows]


@pytest.mark.parametrize("most_frequent", [1_000_000, 3])
def test_report_equals_pairwise_comparison(spark, documents, most_frequent):
    rows = [(i // 2 if i != 5 else None, t) for i, t in enumerate(TEXTS)]  # ids repeat, one is missing
    found = alignment_report(documents(rows).withColumnRenamed("lang", "row"), most_frequent=most_frequent).collect()
    wanted = [(i, *row) for (i, _), row in zip(rows, brute_force(TEXTS))]
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, wanted))


def test_no_documents(spark, documents):
    assert alignment_report(documents([])).collect() == []


def test_tokens_of_unlike_length_overlap():
    assert overlaps([1, 2], [3, 4], [b"ab", b"cd"], [b"abc", b"d"]) == [1 << 32 | 3, 2 << 32 | 3, 2 << 32 | 4]
