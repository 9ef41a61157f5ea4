"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a column expression.  The patterns mark their matches inside the
text, the marked text is split, and the lengths of the pieces give the spans,
so the cost grows with the text and not with the number of matches.

Kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (16 to 19 digits
passing the Luhn test), ``phone`` (8 to 15 digits after a plus) and ``iban``
(mod-97 test).  A match that fails its test is dropped and not tried again from
a later character.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.columns import let

MARK, STAND_IN = "\x01", "\x02"
#: Pieces of one text that are placed together; even, so that every second piece stays a match.
PIECES = 512
#: Characters before a match in which a context word counts.
NEARBY = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(16, 19) & _luhn(digits)


def _ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _iban(value: Column) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.length(plain).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(step(r, c))) == 1)


@dataclass(frozen=True)
class Kind:
    """``needs`` is a string without which no text holds the pattern."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    needs: str = ""


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write|address", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip, 0.6, r"\bip\b|host|server|address|login", "."),
    Kind("card", r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", _card, 0.7,
         "card|credit|visa|pay|kart|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15), 0.6,
         "phone|call|tel|mobil|fax|whatsapp", "+"),
    Kind("iban", r"(?=[A-Z])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _iban, 0.8, "iban|account|bank|konto|cuenta|compte"),
)


def _pieces(text: Column, kind: Kind) -> Column:
    """The text cut at the borders of its matches; every second piece is a match."""
    safe = F.translate(text, MARK, STAND_IN)
    cut = F.split(F.regexp_replace(safe, kind.pattern, f"{MARK}$0{MARK}"), MARK)
    found = text.contains(kind.needs) if kind.needs else text.rlike("[0-9]")
    return F.when(found, cut).otherwise(F.array(text))


def _placed(pieces: Column, kind: Kind) -> Column:
    """Confirmed matches as an array of kind, start, end (in characters, end exclusive) and score."""
    spot = "struct<start:int,value:string,before:string>"

    def piece(part: Column, state: Column, i: Column) -> Column:
        own = F.element_at(part, i)
        before = F.when(i > 1, F.right(F.element_at(part, F.greatest(i - 1, F.lit(1))), F.lit(NEARBY))).otherwise("")
        hit = F.array(F.struct(state["at"].alias("start"), own.alias("value"), before.alias("before")))
        return F.struct((state["at"] + F.length(own)).alias("at"),
                        F.when(i % 2 == 0, F.concat(state["found"], hit)).otherwise(state["found"]).alias("found"))

    def stretch(state: Column, first: Column) -> Column:
        part = F.slice(pieces, first, PIECES)
        empty = F.struct(state["at"].alias("at"), F.array().cast(f"array<{spot}>").alias("found"))
        done = F.aggregate(F.sequence(F.lit(1), F.size(part)), empty, lambda s, i: piece(part, s, i))
        return let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["found"], F.array(d["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{spot}>>").alias("found"))
    spots = F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(PIECES)), start, stretch, lambda s: s["found"]))
    sure = F.filter(spots, lambda s: kind.confirmed(s["value"]))
    spans = F.transform(sure, lambda s: F.struct(
        F.lit(kind.name).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end"),
        (F.lit(kind.score) + F.when(F.lower(s["before"]).rlike(kind.context), 0.1).otherwise(0.0)).alias("score")))
    return F.when(F.size(pieces) > 1, spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def personal_data(df: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the column ``into``: all spans of personal data, by kind and start.

    A null text counts as empty and has none.  Rows are handled one by one, so
    repeated rows give repeated results.  An input column named as ``into`` is
    replaced; other columns are left alone, whatever their names.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    own = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    cut = df.select(whole).select("row", *[_pieces(own, k).alias(k.name) for k in KINDS])
    spans = F.concat(*[_placed(F.col(k.name), k) for k in KINDS])
    return cut.select(*[F.col(f"row.`{c}`") for c in df.columns if c.lower() != into.lower()], spans.alias(into))


def _hidden(text: Column, kind: Kind) -> Column:
    def joined(pieces: Column, whole: Column) -> Column:
        label = lambda p, i: F.when((i % 2 == 1) & kind.confirmed(p), f"[{kind.name.upper()}]").otherwise(p)
        return F.when(F.size(pieces) > 1, F.array_join(F.transform(pieces, label), "")).otherwise(whole)
    return let(text, lambda t: let(_pieces(t, kind), lambda pieces: joined(pieces, t)))


def masked(text: Column) -> Column:
    """The text with each confirmed span replaced by its kind in brackets; texts without any are returned as they are.

    Longer forms go first, so that an account number is not taken for a card.
    In a text with matches the control character U+0001 becomes U+0002.
    """
    for name in ("email", "iban", "card", "ip", "phone"):
        text = _hidden(text, next(k for k in KINDS if k.name == name))
    return text


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the personal data in every whole document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = [k.name for k in KINDS if k.name != "iban"]
    found = personal_data(docs).select("doc_id", "spans")
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")
    return found.select("doc_id", *[count(n).alias(f"n_{n}") for n in base],
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), count("iban").alias("n_iban"),
                        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"))
