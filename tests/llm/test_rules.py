"""Operators with exact results against plain versions of the same rules, on rows that the tests build."""

import hashlib
import re
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugeline.llm import decontaminate, hilbert, nearest, packing, pii, tokens, warc
from gaugeline.llm.components import components, stored, with_hint
from gaugeline.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, text_key string"


def docs(spark, texts):
    """Documents with two further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), "x", "y") for i, t in enumerate(texts)], DOCS)


def test_hilbert_index_visits_every_cell_and_moves_one_step(spark):
    cells = spark.range(512).selectExpr("id % 8 a", "id div 8 % 8 b", "id div 64 c")
    path = sorted((r.h, (r.a, r.b, r.c)) for r in cells.select("*", hilbert.hilbert_index([F.col(c) for c in "abc"], 3).alias("h")).collect())
    assert [h for h, _ in path] == list(range(512))
    assert all(sum(abs(p - q) for p, q in zip(x, y)) == 1 for (_, x), (_, y) in pairwise(path))


@pytest.mark.parametrize("count", [0, 3, 100])
def test_shards_are_even_and_slots_gapless(spark, count):
    rows = docs(spark, ["word " * (i % 7) if i % 5 else None for i in range(count)]).withColumn("shard", F.lit("old"))
    found = hilbert.hilbert_shards(rows, ["lang", "source", "n_chars"], 16, "doc_id").collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == count and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(16)]
    assert max(sizes) - min(sizes) <= 1


# Made-up personal data; the card and account numbers are the usual public examples.
PRIVATE = [
    "mail a@b.com.x@y.com or c+d@e-f.org, host 1.2.3.4.5.6.7.8 and 300.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +49 (30) 1234567, +1 2",
    "ünï é 10.0.0.255 \x01 x@y.de \x01", "", None, "1 " * 3000, "9.9.9.9 " * 700, "@" * 500 + "+" * 500,
]


def test_personal_data_equals_a_plain_search(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def plain(text):
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text or ""):
                digits = re.sub(r"\D", "", m[0])
                if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                        "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                    yield kind, m.start(), m.end()

    found = pii.personal_data(docs(spark, PRIVATE), into="source").collect()
    assert len(found) == len(PRIVATE)
    for r in found:
        assert [(s.kind, s.start, s.end) for s in r.source if s.kind != "iban"] == list(plain(r.text))


def test_masking_replaces_confirmed_spans_only(spark):
    texts = ["pay DE89 3704 0044 0532 0130 00 now", "card 4111 1111 1111 1112", "plain \x01 text", None]
    got = [r.m for r in docs(spark, texts).select("doc_id", pii.masked(F.col("text")).alias("m")).orderBy("doc_id").collect()]
    assert got == ["pay [IBAN] now", "card 4111 1111 1111 1112", "plain \x01 text", None]


def test_archives_keep_payloads_and_refer_to_equal_ones(spark):
    long, other = "ü" * 600, "b" * 1000
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://c/\r\nX: y", "short"), (4, "d", "short"), (5, "e", None), (6, "f", other), (7, "g", long)]
    folder = work_dir(spark, "archives-test")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    streams = stored(spark, warc.write_archives(warc.with_references(table), folder), "streams")
    files = stored(spark, warc.normalised(streams, folder), "files")
    found = {r.page_id: r for r in warc.read_records(files, folder).collect()}
    assert files.agg(F.sum("records")).first()[0] == len(found) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 7, 2: 7}


def test_a_cut_archive_is_an_error():
    data = warc.record(1, None, b"payload", None)
    assert [d for _, d in warc.records(iter([data[:10], data[10:]]))] == [data]
    with pytest.raises(ValueError):
        list(warc.records(iter([data[:-5]])))


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-20, 20, (300, 6))
    vectors[100:200] = vectors[0]
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (950, [1, None]), (1000, [])]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 5).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        want = sorted(((-int(s), i) for i, s in enumerate(scores) if i != q))[:5]
        if len([1 for s in scores if s > 0]) > 5:
            assert got[q] == [(i, -s) for s, i in want]
    assert 900 not in got and 950 not in got


def test_many_nearest_vectors_of_a_block_are_exact():
    vectors = np.random.default_rng(1).integers(-20, 20, (300, 6)).astype(float)
    ids = np.arange(300)
    _, found, scores = nearest.block_top(ids, vectors, ids[:1], vectors[:1], 50)
    own = vectors @ vectors[0]
    want = np.lexsort((ids[1:], -own[1:]))[:50] + 1
    assert found.tolist() == want.tolist() and scores.tolist() == own[want].tolist()


def test_packing_places_every_token_once(spark):
    # Made-up texts, among them one with a special token written out and one longer than a window.
    texts = ["The cat's hat, the HAT.", None, "", "Ünï—code… é <|endoftext|> x", "long text of words " * 3000, "same", "same"] * 3
    definition = tokens.tokenizer_text()
    plain = tokens.encoder(definition).tokenizer
    found = packing.packed(docs(spark, texts), definition).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.WINDOW and at & (at - 1) == 0
    assert packing.packed(docs(spark, []), definition).count() == 0


def test_words_are_encoded_once():
    """Words with the same place in the table do not drive each other out."""
    own, counts = tokens.WordEncoder(tokens.tokenizer_text()), []
    encode = own._ids
    own._ids = lambda words: (counts.append(len(words)), encode(words))[1]
    text = np.frombuffer(" ".join(f"word{i}" for i in range(5000)).encode(), np.uint8)
    first, again = (own.encode(text, np.array([0, len(text)]))[0].tolist() for _ in range(2))
    assert first == again == own.tokenizer.encode(text.tobytes().decode(), add_special_tokens=False).ids
    assert counts == [5000]


def test_a_seed_with_many_words_of_its_own_finds_its_neighbours():
    """Document 0 shares ten words with document 2; a hundred others are its own."""
    words = np.concatenate((np.arange(110), np.arange(200, 300), np.arange(100, 110), np.arange(300, 400)))
    rows = np.repeat([0, 1, 2, 3], [110, 100, 10, 100])
    used = np.array([True, False, False, False])
    idf = np.where(np.arange(400) // 10 == 10, 1.0, 2.0)
    assert packing.ShardIndex(words, rows, 4, idf).nearest(0, used, 3).tolist() == [2]


def test_related_documents_are_packed_together_wherever_they_lie(spark, monkeypatch):
    """Eight subjects take turns in the input, each with words of its own; windows hold one subject, but for those at borders."""
    monkeypatch.setattr(packing, "SHARD_BYTES", 64 << 10)
    rng = np.random.default_rng(6)
    texts = [" ".join(f"{'abcdefgh'[i % 8]}{w}" for w in rng.integers(0, 40, 300)) for i in range(800)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        found = packing.packed(docs(spark, texts), tokens.tokenizer_text()).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id for r in found} == set(range(800))
    subjects = defaultdict(lambda: np.zeros(8))
    for r in found:
        subjects[r.sequence_id][r.doc_id % 8] += r.length
    assert sum(s.max() for s in subjects.values()) > 0.8 * sum(s.sum() for s in subjects.values())


ITEMS = ["Which river crosses the old town of Arlen and feeds the mill pond there? It is the Vessel.",
         "one two three four five six seven", None, "...", "A single longer sentence about nothing in particular at all"]


def test_leaks_are_found_whole_and_only_then(spark):
    items = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    noise = "some other words stand here without any meaning " * 30
    texts = [noise + ITEMS[0] + noise, ITEMS[0].upper(), ITEMS[0][:60], noise, None, "", ITEMS[1] + " " + ITEMS[1], noise * 50 + ITEMS[4]]
    leaks = decontaminate.leaks(F.col("text"), decontaminate.item_indexes(items))
    found = {r.doc_id: [x.item_id for x in r.f] for r in docs(spark, texts).select("doc_id", leaks.alias("f")).collect()}
    assert found == {0: [0], 1: [0], 2: [], 3: [], 4: [], 5: [], 6: [1], 7: [4]}
    none = decontaminate.leaks(F.col("text"), decontaminate.item_indexes(items.limit(0)))
    assert docs(spark, texts).select(F.size(none).alias("n")).agg(F.sum("n")).first()[0] == 0


def test_no_single_changed_word_hides_an_item():
    """Copies of an item in which one word was replaced for the test; the question alone is no leak."""
    index = decontaminate.ItemIndex([7, 8], [ITEMS[0], ITEMS[4]])
    words = ITEMS[0].split()
    edited = [" ".join(["before", *words[:k], "changed" + "." * words[k].endswith("."), *words[k + 1:], "after"]) for k in range(len(words))]
    found = index.matches(pa.array([*edited, ITEMS[0].split("?")[0]]))
    assert {row: [x[0] for x in items] for row, items in found.items()} == {k: [7] for k in range(len(words))}


def test_components_and_hints(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (50, 50)]
    roots = {r.node: r.root for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}
    told = with_hint(spark.range(1000), "id", spark.range(0, 1000, 9), "hint")
    assert told.where("id % 9 = 0 and not hint").count() == 0 and told.where("hint").count() < 130
