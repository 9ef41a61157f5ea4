"""Learnt and sampled operators: held-out accuracy, numeric slopes, and near copies against plain similarity."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gaugeline.llm import language, likelihood, neardup, toxicity
from gaugeline.llm.nets import sigmoid
from gaugeline.llm.words import hash_words, text_blocks

SYLLABLES = {"xa": "ka to mi ru ne so".split(), "xb": "brü schlo gent werf zau pfit".split()}


def invented(rng, kind, words):
    """Text of an invented language."""
    return " ".join("".join(rng.choice(SYLLABLES[kind]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_languages_of_texts_that_training_never_saw(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, kind, rng.randint(3, 200)), kind) for i, kind in enumerate(["xa", "xb"] * 150)]
    net = language.train_language_net([r[1] for r in rows[:200]], [r[2] for r in rows[:200]], steps=200)
    odd = [(900, None, "xa"), (901, "", "xa"), (902, "12 -- 34", None)]
    table = spark.createDataFrame(rows[200:] + odd, "doc_id long, text string, lang string")
    found = table.select("*", language.predicted_language(F.col("text"), net).alias("p")).collect()
    assert all(r.p.lang == "und" and r.p.score == 0 for r in found if r.doc_id >= 900)
    known = [r for r in found if r.doc_id < 900]
    assert np.mean([r.p.lang == r.lang for r in known]) > 0.95 and all(0 <= r.p.score <= 1 for r in known)
    assert language.fitted_net(table.limit(0), F.lit(True)) is None


def test_toxic_words_are_learnt_and_found_in_long_texts(spark):
    rng = random.Random(2)
    # Made-up insults.
    insults = ["zorkhead", "blimpface"]

    def text(bad, words):
        own = invented(rng, "xa", words).split()
        for _ in range(3 if bad else 0):
            own.insert(rng.randrange(len(own)), rng.choice(insults))
        return " ".join(own)

    train = [(text(i % 4 == 0, rng.randint(20, 200)), int(i % 4 == 0)) for i in range(400)]
    net = toxicity.train_toxicity_net(*map(list, zip(*train)), steps=150)
    held = [(text(i % 2 == 0, 2000 if i < 6 else 80), i % 2 == 0) for i in range(60)]
    table = spark.createDataFrame([(t, bool(y)) for t, y in held] + [(None, False), ("", False)], "text string, bad boolean")
    found = table.select("bad", toxicity.toxicity(F.col("text"), net).alias("score")).collect()
    assert np.mean([(r.score >= 0.3) == r.bad for r in found]) > 0.9
    assert all(0 <= r.score <= 1 for r in found)


def test_slopes_of_the_recurrent_network():
    texts = ["ka to mi ru", "to to ne so ka mi " * 10, "so"]
    net = toxicity.train_toxicity_net(texts, [0, 1, 0], steps=1)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    _, _, data, offsets = next(text_blocks(pa.array(texts)))
    words = hash_words(data, offsets)
    x, number = net.inputs(data, words)
    windows, live, _ = toxicity.cut_windows(words, number, len(x.word))
    label = (np.arange(len(windows)) % 2).astype(np.float64)

    def loss():
        w, rows = net.weights, np.concatenate((net.embedded(x), np.zeros((1, toxicity.INPUT))))
        states = np.concatenate([net.read(rows @ w["w_" + s] + w["b_" + s], windows, live, s) for s in ("left", "right")], axis=2)
        p = sigmoid(net.pooled(states, live)[1] @ w["out"] + w["base"][0])
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    for name, slope in toxicity._slopes(net, x, windows, live, label).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old = net.weights[name][at]
        net.weights[name][at] = old + 0.01
        more = loss()
        net.weights[name][at] = old - 0.01
        less = loss()
        net.weights[name][at] = old
        assert abs((more - less) / 0.02 - slope[at]) < 1e-3 + 0.02 * abs(slope[at]), name


def test_word_order_matters_to_the_masked_model(spark):
    rng = random.Random(3)
    phrases = ["ka to mi ru", "ne so ka ka", "ru mi to so"]
    rows = [(i, " ".join(rng.choice(phrases) for _ in range(40))) for i in range(200)] + [(900, None), (901, ""), (902, "..")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    words = likelihood.vocabulary(spark, table)
    net = likelihood.trained_net(spark, table, words)
    mixed = [(i, " ".join(rng.sample(t.split(), 160))) for i, t in rows[:50]]

    def scores(rows):
        found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", likelihood.pseudo_likelihood(F.col("text"), net, words).alias("s"))
        return {r.doc_id: r.s for r in found.collect()}

    whole, shuffled = scores(rows), scores(mixed)
    assert all(whole[i].log_likelihood > shuffled[i].log_likelihood for i in range(50))
    assert all(tuple(whole[i]) == (0, 0.0) for i in (900, 901, 902))


def test_words_that_share_a_token_weigh_by_their_own_counts(spark, monkeypatch):
    """With few tokens, 'zimmo' and 'zummo' share one; the first is thirty times as frequent."""
    monkeypatch.setattr(likelihood, "GROUPS", 9)
    common = [f"w{i}x" for i in range(9 * 9 - likelihood.SHARED - 1)]
    table = spark.createDataFrame([(" ".join(common * 50 + ["zimmo"] * 30 + ["zummo"]),)], "text string")
    words = likelihood.vocabulary(spark, table)
    _, _, data, offsets = next(text_blocks(pa.array(["zimmo zummo w3x"])))
    tokens, shares = words.look_up(data, hash_words(data, offsets))
    assert tokens[0] == tokens[1] <= likelihood.SHARED < tokens[2]
    assert np.allclose(np.exp(shares), [30 / 31, 1 / 31, 1])
    assert likelihood.group_count(10 ** 9) > 2 * likelihood.group_count(10 ** 6)


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"{invented(rng, 'xb', 1)}{rng.randrange(10 ** 6)}" for _ in range(n)]
    base = fresh(300)
    near = [*base[:150], "changed", *base[151:]]
    far = [*base[:100], *fresh(200)]
    hot = [" ".join([*base[:k], f"edit{k}", *base[k + 1:]]) for k in range(5, 295, 2)]
    texts = {0: " ".join(base), 1: " ".join(base), 2: " ".join(near), 3: " ".join(far), 4: " ".join(fresh(300)), 5: "two words", 6: "two words",
             7: "...", 8: "...", 9: None, 10: None, 11: "", 12: " ".join(fresh(5000))} | {20 + i: t for i, t in enumerate(hot)}
    rows = [(i, t, "k", "b") for i, t in texts.items()] + [(4, texts[4], "k", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, text_key string, bands string")
    found = neardup.near_duplicate_classes(spark, table).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(found) == len(rows)
    assert {i: classes[i] for i in range(13)} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11, 12: 12}
    assert all(classes[20 + i] == 0 for i in range(len(hot)))
    kept = neardup.first_of_each_class(spark, table)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 7, 9, 10, 11, 12] and kept.columns == table.columns
    assert neardup.near_duplicate_classes(spark, table.limit(0)).count() == 0


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Variants of one text share their bands, but most stand far apart there: all that share one are compared."""
    monkeypatch.setattr(neardup, "BLOCK_TEXTS", 40)
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(120)]
    texts = []
    for k in range(150):
        own = list(words)
        for at in rng.choice(120, int(rng.integers(1, 4)), replace=False):
            own[at] = f"x{k}y{at}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = neardup.word_weights(docs, "text")
    batch = pa.RecordBatch.from_arrays([pa.array(range(150)), pa.array([b""] * 150), pa.array(texts)], ["doc_id", "text_key", "text"])
    bands = np.array([row for part in neardup._signatures(weights)([batch]) for row in part.column("bands").to_pylist()])
    a, b = np.triu_indices(150, 1)
    alike = neardup.weighted_jaccard(pa.array(texts).take(pa.array(a)), pa.array(texts).take(pa.array(b)), weights) >= neardup.SIMILARITY
    alike &= (bands[a] == bands[b]).any(axis=1)
    least = np.arange(150)
    for _ in range(150):
        np.minimum.at(least, a[alike], least[b[alike]])
        np.minimum.at(least, b[alike], least[a[alike]])
    found = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicate_classes(spark, docs).collect()}
    assert 1 < len(set(least.tolist())) < 150
    assert [found[k] for k in range(150)] == least.tolist()


def test_likelihood_learns_from_every_word(spark):
    table = spark.createDataFrame([(i, " ".join(f"w{(i * k) % 50}" for k in range(i))) for i in range(120)], "doc_id long, text string").repartition(3)
    words = likelihood.vocabulary(spark, table)
    start = likelihood.MaskedNet.fresh(words.groups).packed()
    seen = [table.select("text").mapInArrow(likelihood._trained(start, words, turn), "part long, words double, weights binary").agg(F.sum("words")).first()[0]
            for turn in range(len(likelihood.RATES))]
    assert sum(seen) == sum(range(120))


def test_slopes_match_differences_of_the_loss():
    rng = np.random.default_rng(2)
    net = likelihood.MaskedNet.fresh(9)
    context, tokens = rng.integers(0, 81, (50, 2 * likelihood.SIDE)), rng.integers(0, 81, 50)
    slopes = net.slopes(context, tokens)
    for name, weights in net.weights.items():
        at, before = np.unravel_index(np.argmax(np.abs(slopes[name])), weights.shape), weights.copy()
        losses = []
        for step in (0.01, -0.01):
            weights[at] = before[at] + step
            losses.append(-net.log_probabilities(context, tokens).mean())
        weights[at] = before[at]
        assert np.isclose((losses[0] - losses[1]) / 0.02, slopes[name][at], rtol=0.01), name


def test_words_of_a_group_are_predicted_together():
    """One array has the logits of all words, so that shares are taken once for a batch and not once for each group."""
    net, h = likelihood.MaskedNet.fresh(9), np.ones((6, likelihood.HIDDEN), np.float32)
    order, group, _, rows = net.by_group(np.array([80, 0, 40, 1, 79, 41]))
    assert list(order) == [1, 3, 2, 5, 0, 4] and [g for g, _ in rows] == [0, 4, 8]
    expected = np.stack([h[0] @ net.weights["word"][g] + net.weights["word_base"][g] for g in group])
    assert np.allclose(net.word_logits(h, rows), expected, atol=1e-5)
    shares = likelihood.shares_of(np.array([[1000, 0, -1000], [2, 2, 2]], np.float32))
    assert np.allclose(shares, [[1, 0, 0], [1 / 3] * 3])
