"""Column helpers shared by the operators.

Every helper returns a Spark ``Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation.  None of them depends on
the session time zone: local time is a fixed offset applied arithmetically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
# Local time of the monitored sites is UTC+8 (no daylight saving).
DEFAULT_UTC_OFFSET_MS = 8 * 3_600_000
# Largest signed 64-bit integer; history row keys reverse time against it.
LONG_MAX = 9_223_372_036_854_775_807


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def domain_of(topic: str | Column = "topic") -> Column:
    """Second dot-separated part of a topic name (``tlm.gas.net`` -> ``gas``)."""
    return F.get(F.split(col(topic), r"\."), 1)


def first_value(values: str | Column = "values") -> Column:
    """``values[0]``, null when the array is empty or null."""
    return F.get(col(values), 0)


def floor_div(x: str | Column, d: int) -> Column:
    """Integer division rounding towards minus infinity, exact on longs."""
    x = col(x)
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def ms_of_day(ms: str | Column, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """Milliseconds since local midnight of the instant's own local day."""
    return F.pmod(col(ms) + F.lit(utc_offset_ms), F.lit(DAY_MS))


def local_day(ms: str | Column, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """Local calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div(col(ms) + F.lit(utc_offset_ms), DAY_MS).cast("int"))


def format_local_time(ms: str | Column, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """``yyyy-MM-dd HH:mm:ss:SSS`` in local time, independent of the session zone."""
    shifted = col(ms) + F.lit(utc_offset_ms)
    tod = F.pmod(shifted, F.lit(DAY_MS))

    def two(c: Column, width: int = 2) -> Column:
        return F.lpad(c.cast("string"), width, "0")

    return F.concat(
        local_day(ms, utc_offset_ms).cast("string"),
        F.lit(" "),
        two(floor_div(tod, 3_600_000)),
        F.lit(":"),
        two(floor_div(F.pmod(tod, F.lit(3_600_000)), 60_000)),
        F.lit(":"),
        two(floor_div(F.pmod(tod, F.lit(60_000)), 1000)),
        F.lit(":"),
        two(F.pmod(tod, F.lit(1000)), 3),
    )


def json_double(text: str | Column) -> Column:
    """A JSON number or numeric string (as text) read as a double, else null."""
    return _try_double(col(text))


def _try_double(c: Column) -> Column:
    t = F.trim(c)
    # A numeric text; JSON literals such as true/null and non-numeric strings give null.
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))


def json_long(text: str | Column) -> Column:
    """A JSON integer (number or numeric string) as a long, else null."""
    d = _try_double(col(text))
    return F.when(d == F.floor(d), F.coalesce(F.trim(col(text)).try_cast("bigint"), d.cast("bigint")))


def java_float_text(x: str | Column) -> Column:
    """Text of a float as the JVM prints it: ``12.5``, ``1.0E7``, ``NaN``."""
    return col(x).cast("float").cast("string")


def reading_order() -> list[Column]:
    """Arrival order of a sensor's readings: packets by consumption, then entry position."""
    return [F.col("ingest_ms"), F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset"), F.col("pos")]


def packet_order() -> list[Column]:
    return [F.col("ingest_ms"), F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset")]


def strictly_between(lo: Column, x: Column, hi: Column) -> Column:
    """``lo < x < hi`` with null or NaN on any side giving false."""
    return F.coalesce((lo < x) & (x < hi) & ~F.isnan(x) & ~F.isnan(lo) & ~F.isnan(hi), F.lit(False))


def gt(x: Column, t: Column) -> Column:
    """``x > t``, false when either side is null or NaN (Java comparison semantics)."""
    return F.coalesce((x > t) & ~F.isnan(x) & ~F.isnan(t), F.lit(False))


def lt(x: Column, t: Column) -> Column:
    """``x < t``, false when either side is null or NaN (Java comparison semantics)."""
    return F.coalesce((x < t) & ~F.isnan(x) & ~F.isnan(t), F.lit(False))
