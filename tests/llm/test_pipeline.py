"""The corpus pipeline on small tables that the tests build."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugeline.llm.components import BATCH_ROWS

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def written(spark, folder, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "Which river crosses the old town of the northern valley? The silver river crosses it near the mill.")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def text(i):
    return " ".join(f"word{i}x{j} and" for j in range(40))


@pytest.mark.parametrize("labelled", [False, True])
def test_clean_documents_come_through_with_or_without_labels(spark, tmp_path, labelled):
    texts = [text(i) for i in range(12)] + [text(3), None, "", "12 34 --"]
    # A made-up leak: the test item inside a longer text.
    texts.append(text(50) + " Which river crosses the old town of the northern valley? The silver river crosses it near the mill. " + text(51))
    rows = [(i, t, "en" if labelled and i % 2 else None, "a", len(t or ""), "x") for i, t in enumerate(texts)]
    folder = written(spark, tmp_path, rows)
    before = spark.conf.get(BATCH_ROWS)
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(range(12))
    assert spark.conf.get(BATCH_ROWS) == before
    if labelled:
        first = corpus_pipeline.with_language(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
        assert first.columns == [c.split()[0] for c in DOCS.split(", ")]
        assert first.where(F.col("lang") == "en").count() == first.count() == 14


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [])).count() == 0
