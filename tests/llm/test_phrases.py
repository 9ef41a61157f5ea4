"""Collocations against a plain version that counts every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gaugeline.llm import phrases


def plain(docs, wanted):
    total, counts = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        most = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        most[p[i:j]] = max(most[p[i:j]], a)
        rows = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * most[p] < 80 * a:
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:wanted], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def check(spark, docs, wanted, depth=None):
    table = spark.createDataFrame([(i, t, g, 1) for i, (g, t) in enumerate(docs)], "doc_id long, text string, lang string, n int")
    found = phrases.collocations(table.repartition(3), wanted, depth)
    assert sorted(map(tuple, found.collect())) == plain(docs, wanted)


@pytest.mark.parametrize("wanted, depth", [(25, 10), (5000, None)])
def test_phrases_equal_those_of_full_counts(spark, wanted, depth):
    rng = np.random.default_rng(5)
    fixed = ["Alpha beta gamma delta epsilon", "north of the river", "of the", "in the end of the day", "ÜN ünï öde\tx"]

    def text():
        parts = []
        for _ in range(int(rng.integers(5, 60))):
            parts.append(fixed[int(rng.integers(len(fixed)))] if rng.random() < 0.25 else f"w{min(int(rng.zipf(1.4)), 60)}")
            parts.append([" ", " ", " ", "  ", ". ", "\n", ",", "\t"][int(rng.integers(8))])
        return "".join(parts)
    docs = [(["en", "EN", None, "de"][i % 4 if i % 3 else 0], text()) for i in range(700)]
    check(spark, docs, wanted, depth)


def test_odd_texts(spark):
    docs = [("en", None), ("en", ""), ("en", " .,; "), ("fr", "a b"), ("de", "x y " * 400 + "." * 50), ("de", "z" * 3000 + " " + "q")]
    check(spark, docs, 10)
    check(spark, docs[:3], 10)
