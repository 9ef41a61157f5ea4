"""Quality rules whose strictness is certified on labelled documents.

Each rule measures one property of a text, such as its share of repeated words,
and rejects from a cutoff on.  How strict the cutoffs are is not set by hand:
all rules move together from mild to strict cutoffs in fixed steps, and for
every stratum (a language, by default) the steps are tested one after the other
on the labelled good documents.  A step passes if an exact binomial test rules
out that it rejects more than the allowed share of good documents.  The first
step that fails ends the search, and the last one that passed is used; without
any, the rules reject nothing there.

A fixed order of tests needs no correction for the number of steps; the error
probability is divided by the number of strata.  So with probability
``1 - ERROR`` no stratum loses more than ``FALSE_REJECTIONS`` of its good documents.

Everything is a column expression or an aggregate.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.llm.columns import let
from gaugeline.llm.components import stored

#: Share of a stratum's good documents that the rules may reject, and the probability that any stratum exceeds it.
FALSE_REJECTIONS, ERROR = 0.02, 0.05
#: Steps from the mildest to the strictest cutoffs.
STEPS = 50
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Base rule: fewest words, and the largest percentage of words in repeated windows of three.
FEWEST_WORDS, MOST_REPEATED = 50, 50
UNKNOWN = "und"


@dataclass(frozen=True)
class Rule:
    """A measure of a text's counts, and the mildest and the strictest value from which on it rejects."""

    measure: Column
    mildest: float
    strictest: float

    def step(self) -> Column:
        """The first step that rejects a document; ``STEPS`` if none does."""
        part = (self.mildest - self.measure) / (self.mildest - self.strictest)
        return F.greatest(F.least(F.ceil(part * (STEPS - 1)), F.lit(STEPS)), F.lit(0)).cast("int")


def rules() -> tuple[Rule, ...]:
    a_word = lambda count: F.col(count) / F.col("n_words")
    return (
        Rule(a_word("n_symbols"), 1.0, 0.1),
        Rule(a_word("n_repeat_words"), 0.5, 0.2),
        Rule(F.col("n_dup_lines") / F.col("n_lines"), 0.9, 0.3),
        Rule(a_word("word_chars"), 20.0, 10.0),
        Rule(-a_word("word_chars"), -1.0, -3.0),
    )


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def with_repeated_words(df: DataFrame, words: str, into: str) -> DataFrame:
    """Add the number of words that lie in a window of three consecutive words found twice or more.

    A window becomes one number, its hash above and its place below, and these
    are sorted, so that equal windows become neighbours; neighbours count after
    a comparison of their words.  One ``select`` for each step keeps every step compiled.
    """
    own = [F.col(f"`{c}`") for c in df.columns]
    w = F.col(words)
    place = lambda x: x.bitwiseAND(F.col("_low")).cast("int")
    df = df.select(*own, F.expr(f"shiftleft(1L, cast(ceil(log2(size({words}) + 1)) as int)) - 1").alias("_low"))
    hashed = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(
        x, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(F.bitwise_not(F.col("_low"))).bitwiseOR(i.cast("long")))
    df = df.select(*own, "_low", hashed.alias("_windows"))
    df = df.select(*own, "_low", F.sort_array("_windows").alias("_windows"))
    s = F.col("_windows")
    equal = lambda i: F.get(s, i).bitwiseXOR(F.get(s, i + 1)).bitwiseAND(F.bitwise_not(F.col("_low"))) == 0
    pairs = F.filter(F.sequence(F.lit(0), F.size(s) - 2), equal)
    df = df.select(*own, F.when(F.size(s) > 1, F.transform(pairs, lambda i: F.struct(
        place(F.get(s, i)).alias("a"), place(F.get(s, i + 1)).alias("b")))).alias("_pairs"))
    same = lambda p: (F.slice(w, p["a"] + 1, 3) == F.slice(w, p["b"] + 1, 3))
    covered = F.flatten(F.transform(F.filter("_pairs", same), lambda p: F.array(
        p["a"], p["a"] + 1, p["a"] + 2, p["b"], p["b"] + 1, p["b"] + 2)))
    return df.select(*own, F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias(into))


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the counts of each whole text; a null text counts as empty.

    Words are runs of characters other than blanks, lines are parts between line
    feeds that hold a word.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    own = docs.select(*keep, _words(t).alias("_words"), lines.alias("_lines"),
                      F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    counted = own.select(*keep, "n_symbols", F.size("_words").cast("long").alias("n_words"), "_words",
                         F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                         F.size("_lines").cast("long").alias("n_lines"),
                         (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    return with_repeated_words(counted, "_words", "n_repeat_words").drop("_words")


def base_failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def surely_below(failures: Column, trials: Column, share: float, error: Column) -> Column:
    """Whether so few failures rule out a true share above ``share``, but for the probability ``error``.

    The exact binomial probability of at most ``failures`` in ``trials``, summed in logarithms.
    """
    none = trials * math.log1p(-share)
    odds = math.log(share) - math.log1p(-share)

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((trials - i + 1) / i) + odds
        high, low = F.greatest(s["total"], term), F.least(s["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))
    start = F.struct(none.alias("term"), none.alias("total"))
    total = F.when(failures == 0, none).otherwise(F.aggregate(F.sequence(F.lit(1), failures), start, add, lambda s: s["total"]))
    return F.when(failures < share * trials, total <= F.log(error)).otherwise(False)


def certified_steps(good: DataFrame, share: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """The strictest certified step of each stratum, from good documents (``stratum``, ``step``); strata without one are left out."""
    counts = good.groupBy("stratum", "step").agg(F.count("*").alias("n"))
    strata = counts.groupBy("stratum").agg(F.sum("n").alias("trials"), F.collect_list(F.struct("step", "n")).alias("by_step"))
    level = F.lit(error) / F.count("*").over(Window.partitionBy(F.lit(0)))

    def passes(step: Column) -> Column:
        rejected = F.aggregate(F.filter("by_step", lambda b: b["step"] <= step), F.lit(0).cast("long"), lambda s, b: s + b["n"])
        return let(rejected, lambda x: surely_below(x, F.col("trials"), share, F.col("level")))
    tested = strata.withColumn("level", level).withColumn("passed", F.transform(F.sequence(F.lit(0), F.lit(STEPS - 1)), passes))
    failure = F.array_position("passed", False)
    return (tested.select("stratum", F.when(failure > 0, failure - 1).otherwise(STEPS).alias("steps"))
            .where("steps > 0").select("stratum", (F.col("steps") - 1).cast("int").alias("last_step")))


def judged(docs: DataFrame, labels: DataFrame, stratum: Column, key: str = "doc_id") -> DataFrame:
    """All documents with ``key``, their counts, ``base_failed`` and ``kept``.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad; null says nothing); a
    document labelled more than once is good if all its labels say so.  A null
    stratum counts as ``und``.  Without labels only the base rule rejects.
    Equal documents of a stratum are judged alike, and each stays a row; other
    columns of ``docs`` are left out, so their names do not matter.
    """
    own = docs.select(F.col(key), F.coalesce(stratum.cast("string"), F.lit(UNKNOWN)).alias("stratum"), "text")
    steps = [F.coalesce(r.step(), F.lit(STEPS)) for r in rules()]
    rows = measured(own, [key, "stratum"]).withColumn("base_failed", base_failed()).withColumn(
        "step", F.when(F.col("n_words") > 0, F.least(*steps)).otherwise(STEPS))
    # Written before any filter: filters would be moved into the long expressions above and repeat them.
    rows = stored(docs.sparkSession, rows, "text-measures")
    good = labels.where("quality is not null").groupBy(key).agg(F.min("quality").alias("quality")).where("quality = 1")
    limits = certified_steps(rows.where("not base_failed").join(good.select(key), key, "left_semi"))
    kept = ~F.col("base_failed") & (F.col("step") > F.coalesce("last_step", F.lit(-1)))
    return rows.join(limits, "stratum", "left").withColumn("kept", kept).drop("step", "last_step")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every whole document, whether the base rule rejects it, and whether it is kept; by language."""
    read = lambda name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    found = judged(read("documents"), read("labels"), F.col("lang"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
