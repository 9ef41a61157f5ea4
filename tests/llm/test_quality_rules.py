"""Quality rules: counts against a plain version, certified steps against exact binomial sums."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeline.llm import quality_rules as qr

TEXTS = [
    None, "", " \n\t ", "one", "a b c", "a b c a b c", "a a a a a", "x y z x y q x y z",
    "line one\nline one\n\n \n \nother\r\nother\nline one", "# * $ % & | < > ##",
    "ünï cödé   wörds \x0b\x0c here", "word " * 3000, " ".join(str(i % 97) for i in range(5000)),
    "good text of many different words " + " ".join(f"w{i}" for i in range(200)),
]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))


def test_counts_equal_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS + TEXTS[5:7])], "doc_id long, text string, _words string, n_words int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = {r.doc_id: r for r in qr.judged(docs, labels, F.lit(None)).collect()}
    assert len(found) == len(TEXTS) + 2
    for i, t in enumerate(TEXTS + TEXTS[5:7]):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(t)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert r.kept == (not r.base_failed)


@pytest.mark.parametrize("trials", [1, 149, 700, 5000])
def test_the_binomial_test_is_exact(spark, trials):
    share, error = 0.02, 0.05
    rows = [(x, trials) for x in range(0, min(trials, 130))]
    found = spark.createDataFrame(rows, "x long, n long").select("x", qr.surely_below(F.col("x"), F.col("n"), share, F.lit(error)).alias("ok"))
    for x, ok in found.collect():
        total = math.fsum(math.comb(trials, i) * share ** i * (1 - share) ** (trials - i) for i in range(x + 1)) if trials < 1000 else None
        if total is not None:
            assert ok == (total <= error and x < share * trials)
        elif x in (60, 110):
            assert ok == (x == 60)


def test_rules_reject_bad_documents_and_spare_good_ones_by_stratum(spark):
    good = " ".join(f"word{i}" for i in range(60))
    bad = good + " #" * 40
    rows = [(i, bad if i % 4 == 0 else good, "many" if i < 1600 else "few") for i in range(1640)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 <> 0 as int) quality").union(spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int"))
    found = qr.judged(docs, labels, F.col("lang")).select("doc_id", "stratum", "kept").collect()
    assert len(found) == len(rows)
    # Ten good documents are too few to certify anything in the second stratum.
    assert all(r.kept == (r.stratum == "few" or r.doc_id % 4 != 0) for r in found)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert qr.judged(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"), F.col("lang")).count() == 0
