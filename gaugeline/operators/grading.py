"""Alarm grading of readings against thresholds.

Level 0 is normal and 1 to 3 are alarm levels with 1 the outermost band.  All
comparisons are strict; a comparison with a null threshold or a NaN value is
false, as in the JVM.  Every grader is a ``when`` chain over columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.columns import gt, lt, ms_of_day, DEFAULT_UTC_OFFSET_MS


def _t(prefix: str, name: str) -> Column:
    return F.col(prefix + name)


def outer_bands(v: Column, u1: Column, d1: Column, u2: Column, d2: Column, u3: Column, d3: Column,
                closed: bool = False) -> Column:
    """1 if ``v > U1 or v < D1``; else 2 if ``U2 < v < U1 or D1 < v < D2``; else 3 likewise; else 0.

    With ``closed`` a value exactly on a band edge falls into the outer band
    instead of between bands.
    """
    if closed:
        def ge(x, t):
            return gt(x, t) | F.coalesce(x == t, F.lit(False))

        def le(x, t):
            return lt(x, t) | F.coalesce(x == t, F.lit(False))
        # Reaching a threshold enters its band; the chain tests the outer bands first.
        lvl1 = ge(v, u1) | le(v, d1)
        lvl2 = ge(v, u2) | le(v, d2)
        lvl3 = ge(v, u3) | le(v, d3)
    else:
        lvl1 = gt(v, u1) | lt(v, d1)
        lvl2 = (gt(v, u2) & lt(v, u1)) | (gt(v, d1) & lt(v, d2))
        lvl3 = (gt(v, u3) & lt(v, u2)) | (gt(v, d2) & lt(v, d3))
    return (F.when(F.coalesce(lvl1, F.lit(False)), 1)
            .when(F.coalesce(lvl2, F.lit(False)), 2)
            .when(F.coalesce(lvl3, F.lit(False)), 3)
            .otherwise(0))


def outer_bands_inner_first(v: Column, u1: Column, d1: Column, u2: Column, d2: Column, u3: Column,
                            d3: Column) -> Column:
    """Outer bands tested from level 3 to level 1; differs from ``outer_bands`` only if bands overlap."""
    lvl3 = (gt(v, u3) & lt(v, u2)) | (gt(v, d2) & lt(v, d3))
    lvl2 = (gt(v, u2) & lt(v, u1)) | (gt(v, d1) & lt(v, d2))
    lvl1 = gt(v, u1) | lt(v, d1)
    return F.when(lvl3, 3).when(lvl2, 2).when(lvl1, 1).otherwise(0)


def inner_bands(v: Column, u1: Column, d1: Column, u2: Column, d2: Column, u3: Column, d3: Column) -> Column:
    """First k of 1, 2, 3 with ``Dk < v < Uk``; else 0.  The band is the alarm region."""
    return (F.when(gt(v, d1) & lt(v, u1), 1)
            .when(gt(v, d2) & lt(v, u2), 2)
            .when(gt(v, d3) & lt(v, u3), 3)
            .otherwise(0))


def upper_only(v: Column, u1: Column, u2: Column, u3: Column) -> Column:
    """First k of 1, 2, 3 with ``v < Uk``; else 0 (used when lower limits are missing)."""
    return F.when(lt(v, u1), 1).when(lt(v, u2), 2).when(lt(v, u3), 3).otherwise(0)


def zeroed_value(v: Column, zero: Column) -> Column:
    """``float(v) - float(zero or 0)`` in single precision."""
    return (v.cast("float") - F.coalesce(zero, F.lit(0.0)).cast("float")).cast("float")


def shifted(t: Column, zero: Column) -> Column:
    """A threshold moved by the zero offset, in double precision."""
    return t - F.coalesce(zero, F.lit(0.0))


def shifted_bands(value: Column, zero: Column, prefix: str = "", inner_first: bool = False) -> Column:
    """Outer bands on a zeroed value, with each threshold shifted by the same offset."""
    ts = [shifted(_t(prefix, n), zero) for n in ("u1", "d1", "u2", "d2", "u3", "d3")]
    return (outer_bands_inner_first if inner_first else outer_bands)(value, *ts)


def rule_for_time(rules: Column, time: Column, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """First rule in list order with ``start_time < ms of day < end_time``; null when none.

    A range lookup inside the row's own rule array, so it cannot multiply rows.
    """
    d = ms_of_day(time, utc_offset_ms)
    return F.get(F.filter(rules, lambda r: (r["start_time"] < d) & (d < r["end_time"])), 0)


def packet_rule_cutoff(entries_rules_missing: Column) -> Column:
    """Position of the first entry of a packet without a rule (array of booleans); null when all have one.

    A single miss leaves the rest of the packet ungraded.
    """
    p = F.array_position(entries_rules_missing, True)
    return F.when(p > 0, p - 1)


def with_schedule_rule(packets: DataFrame, rules_col: str = "rules",
                       utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """On packets: ``rule_cutoff``, the first entry position whose sample time matches no rule.

    Computed on the entry array before unpacking, so no window over the
    packet's readings is needed.
    """
    missing = F.transform("entries", lambda e: rule_for_time(F.col(rules_col), e["time"], utc_offset_ms).isNull())
    return packets.withColumn("rule_cutoff", F.when(F.col(rules_col).isNull(), F.lit(0))
                              .otherwise(packet_rule_cutoff(missing)))
