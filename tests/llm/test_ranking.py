"""Ranked search against a plain version that scores every document."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gaugeline.llm import ranking
from gaugeline.llm.components import stored


def plain(docs, items, k):
    terms = lambda t: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = {}
    for item, text in set(items):
        scored = []
        for i, c in held:
            n = sum(c.values())
            m = 25 + (75 * n * n_docs) // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * ((10 ** 9 * c[w]) // (1000 * c[w] + 8 * m))
                    for w in terms(text) if c[w])
            if s > 0:
                scored.append((-s, i))
        out[item] = [(i, -s) for s, i in sorted(scored)[:k]]
    return {i: v for i, v in out.items() if v}


def check(spark, docs, items, k=10, segment=10_000):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, terms string, n int").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = defaultdict(list)
    for r in ranking.searched(stored(spark, ranking.indexed(table, segment=segment), "index"), queries, k).orderBy("item_id", "rank").collect():
        got[r.item_id].append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert dict(got) == plain(docs, items, k)


@pytest.mark.parametrize("segment", [100, 10_000])
def test_ranks_equal_those_of_an_exhaustive_search(spark, segment):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    draw = lambda n: " ".join(words[int(i)] for i in np.minimum(rng.zipf(1.3, n) - 1, 399))
    docs = [(i, draw(int(rng.integers(1, 80)))) for i in range(900)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)]
    check(spark, docs, [(i, draw(12)) for i in range(25)], segment=segment)


def test_odd_documents_and_queries(spark):
    docs = [(1, None), (2, ""), (3, "..."), (4, "Ünï-cödé ÜNÏ word_word"), (5, "word " * 5000 + "rare"), (6, "rare"), (7, "rare"), (-8, "rare")]
    check(spark, docs, [(1, "RARE rare word"), (1, "RARE rare word"), (2, None), (3, "?!"), (4, "unknown"), (5, "Ünï")], k=2)
    check(spark, [(1, None)], [(1, "word")])
    check(spark, docs, [])
    check(spark, [], [(1, "word")])
