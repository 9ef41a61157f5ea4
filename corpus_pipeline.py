"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last keep the columns of ``docs``.  ``run`` writes every stage's result to shared
storage before the next one reads it, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import decontaminate, language, neardup, packing, pii, tokens
from gaugeline.llm.components import BATCH_ROWS, short_batches, stored

#: Score from which on a predicted language replaces another one.
SURE = 0.99


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a letter, with the language of their text.

    The prediction fills a missing ``lang`` and replaces one that it contradicts
    with near certainty.  Without any labelled document there is nothing to
    learn from: the texts stay, with the ``lang`` they have.
    """
    short_batches(spark)
    net = language.fitted_net(docs, F.lit(True))
    found = docs.where(F.col("text").rlike(r"\p{L}"))
    if net is None:
        return found
    found = found.select(F.struct("*").alias("row"), language.predicted_language(F.col("text"), net).alias("p"))
    lang = F.when(F.col("row.lang").isNull() | (F.col("p.score") >= SURE), F.col("p.lang")).otherwise(F.col("row.lang"))
    return found.select(*[lang.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal or similar texts, that with the smallest id."""
    short_batches(spark)
    return neardup.first_of_each_class(spark, docs)


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    short_batches(spark)
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return docs.where(F.size(decontaminate.leaks(F.col("text"), decontaminate.item_indexes(items))) == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; n_chars follows the new text."""
    hidden = docs.withColumn("text", pii.masked(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, packed with related neighbours."""
    short_batches(spark)
    return packing.packed(docs, tokens.tokenizer_text())


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("test items", without_test_items),
    ("personal data", without_personal_data),
    ("packing", into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces.

    Null and empty texts leave in the first stage, repeated ones in the second;
    an empty table gives no pieces.  The session's settings are as before afterwards.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    rows = spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(BATCH_ROWS, rows)
    return docs
