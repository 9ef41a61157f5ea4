"""Per-sensor sequential operators: hold-and-repair despiking, last-good
despiking and alarm throttling.

Each depends on its own earlier decisions, so neither a window function nor an
aggregate expresses it.  Rows are partitioned by sensor, or by stretches of a
sensor's series between which no state passes (``in_stretches``), and sorted by
(sensor, arrival order) inside each partition; one pass in Python then
walks the partition's Arrow batches in order and carries each sensor's small
state from batch to batch.  No sensor's readings are ever gathered into one
frame: memory holds one batch plus the state (for the hold, the readings of
one open hold).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.columns import gt, lt
from gaugeline.operators.series import SLICE, SLICE_MS, partitioned, with_earlier

# Readings within this many milliseconds of sample time after an out-of-band
# reading are held back before the hold is repaired or released.
HOLD_MS = 2_000
# After an emitted alarm, a sensor's further alarms are suppressed this long.
ALARM_SPACING_MS = 10_000
#: A sensor with more than one in so many rows is divided between tasks; there are fewer such sensors than this.
BUSY = 200
#: Arrival time in which a busy sensor's series is cut once: its packets may come many times a second.
STRETCH_MS = 600_000


def in_order(df: DataFrame, key: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows hash-partitioned by ``key`` and sorted by ``key`` then ``order`` within each partition."""
    return partitioned(df, partitions, key).sortWithinPartitions(key, *order)


def in_stretches(rows: DataFrame, order: list[str], until: Column, clock: Column, cut_after: bool = False,
                 slice_ms: int = STRETCH_MS, copies: bool = False, partitions: int | None = None) -> DataFrame:
    """Rows partitioned by stretches of each sensor's series that can be walked apart, sorted by sensor and ``order``.

    ``until`` is how long a row can influence later ones, null for never.  The
    series of a busy sensor, one with more than one in ``BUSY`` of all rows, is
    cut once in each arrival-time slice that has a row whose ``clock`` lies
    beyond every earlier ``until`` (after that row with ``cut_after``); a slice
    without such a row continues the stretch before it.  So the work of a busy
    sensor spreads over tasks and the result stays that of one pass.  Other
    sensors are one stretch each.  The first column of ``order`` is the arrival
    time in milliseconds.  With ``copies`` rows that are equal in sensor and
    ``order`` are copies, of which one stays.  Without ``partitions`` Spark
    chooses their number.

    The cuts are found on the few columns that they need, so whole rows are
    moved only once.
    """
    keys = ["sensor_id", "_slice"]
    r = rows.withColumn("_slice", F.floor(F.col(order[0]) / slice_ms))
    sizes = rows.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_rows"))
    every = sizes.agg(F.sum("_rows").alias("_every"))
    busy = sizes.join(F.broadcast(every), F.col("_rows") * BUSY > F.col("_every")).select("sensor_id")
    narrow = r.select(*keys, *order, until.alias("_until"), clock.alias("_clock")).join(F.broadcast(busy), "sensor_id", "left_semi")
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if cut_after else -1)
    narrow = narrow.withColumn("_reach", F.max("_until").over(within))
    free = F.when(F.col("_reach").isNull() | (F.col("_clock") > F.col("_reach")), F.col("_clock"))
    # Of the rows that no earlier one of their slice reaches, that with the latest clock is free of earlier slices if any is.
    slices = narrow.groupBy(*keys).agg(F.max("_until").alias("_until"), F.max(free).alias("_free"), F.max_by(F.struct(*order), free).alias("_at"))
    earlier = Window.partitionBy("sensor_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.max("_until").over(earlier))
    slices = slices.withColumn("_at", F.when(F.col("_before").isNull() | (F.col("_free") > F.col("_before")), F.col("_at")))
    slices = slices.select(*keys, "_at", F.last(F.when(F.col("_at").isNotNull(), F.col("_slice")), True).over(earlier).alias("_open"))

    own = F.struct(*order)
    begun = own > F.col("_at") if cut_after else own >= F.col("_at")
    stretch = F.when(begun, F.col("_slice")).otherwise(F.coalesce("_open", F.lit(-1)))
    r = r.join(F.broadcast(slices), keys, "left").withColumn("_stretch", stretch).select(*rows.columns, "_stretch")
    r = partitioned(r, partitions, "sensor_id", "_stretch")
    if copies:
        r = r.dropDuplicates(["sensor_id", "_stretch", *order])
    return r.sortWithinPartitions("sensor_id", "_stretch", *order).select(*rows.columns)


def in_whole_stretches(rows: DataFrame, order: list[str], until: Column, clock: Column, cut_after: bool = False,
                       slice_ms: int = SLICE_MS) -> DataFrame:
    """Rows partitioned by stretches of each sensor's series that can be walked apart, sorted by sensor and ``order``.

    ``until`` is how long a row can influence later ones, null for never.  The
    series is cut at the first row of an arrival-time slice whose ``clock`` lies
    beyond every earlier ``until`` (after that row with ``cut_after``); a slice
    without such a row continues the stretch before it.  So the work of a busy
    sensor spreads over tasks and the result stays that of one pass.  The first
    column of ``order`` is the arrival time in milliseconds.
    """
    keys = ["sensor_id", "_slice"]
    r = rows.withColumns({"_slice": F.floor(F.col(order[0]) / slice_ms), "_until": until, "_clock": clock}).repartition(*keys)
    slices = Window.partitionBy("sensor_id").orderBy("_slice")
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy(*order)
    before = r.groupBy(*keys).agg(F.max("_until").alias("_most")).select(*keys, F.max("_most").over(earlier).alias("_before"))
    reach = F.max("_until").over(within.rowsBetween(Window.unboundedPreceding, 0 if cut_after else -1))
    r = r.join(before, keys).withColumn("_cut", F.coalesce(F.col("_clock") > F.greatest("_before", reach), F.col("_clock").isNotNull()))
    if cut_after:
        r = r.withColumn("_cut", F.coalesce(F.lag("_cut").over(within), F.lit(False)))
    r = r.withColumn("_begun", F.max("_cut").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    begins = r.groupBy(*keys).agg(F.max(F.when(F.col("_cut"), F.col("_slice"))).alias("_begin"))
    # What lies before a sensor's first cut stays with the stretch behind it.
    begins = begins.select(*keys, F.coalesce(
        F.last("_begin", True).over(earlier),
        F.first("_begin", True).over(slices.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_open"))
    r = r.join(begins, keys).withColumn("_stretch", F.when(F.col("_begun") & F.col("_open").isNotNull() & (F.col("_open") < F.col("_slice")),
                                                           F.col("_slice")).otherwise(F.col("_open")))
    return r.repartition("sensor_id", "_stretch").sortWithinPartitions("sensor_id", *order).select(*rows.columns)


def _band(lo: float, x: float, hi: float) -> bool:
    # NaN compares false on both sides, so it is never in band.
    return bool(lo < x < hi)


# ------------------------------------------------------------------ hold and repair

HOLD_INPUT = ["sensor_id", "topic", "kafka_partition", "kafka_offset", "pos", "ingest_ms", "rtime", "time", "level",
              "v", "burr_min", "burr_max", "channels"]
HOLD_SCHEMA = ("sensor_id string, topic string, kafka_partition int, kafka_offset bigint, pos int, time bigint, "
               "level int, value float, repaired boolean, emit_topic string, emit_partition int, emit_offset bigint, "
               "emit_rtime bigint, emit_ingest_ms bigint, emit_seq bigint, ingest_ms bigint, channels string")
_ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "float": pa.float32(), "boolean": pa.bool_()}
HOLD_TYPES = {name: _ARROW[kind] for name, kind in (c.split() for c in HOLD_SCHEMA.split(", "))}


def _repair(buf: list[tuple], lo: float, hi: float) -> list[float]:
    """Out-of-band values take the last in-band value before them in the buffer, else the band midpoint."""
    mid = float(np.float32((lo + hi) / 2.0))
    out, last_good = [], None
    for r in buf:
        v = r[9]
        if _band(lo, v, hi):
            last_good = v
            out.append(v)
        else:
            out.append(last_good if last_good is not None else mid)
    return out


def _limits(lo, hi) -> bool:
    return lo is not None and hi is not None and not (np.isnan(lo) or np.isnan(hi))


def hold_step(r: tuple, buf: list[tuple], deadline, hold_ms: int = HOLD_MS, both_bounds_on_last: bool = False):
    """One reading through the hold state machine.

    ``r`` follows ``HOLD_INPUT`` (value ``v`` at 9, limits at 10 and 11, a
    missing limit as None or NaN).  Channels after the first pass unchanged.  Returns the emitted readings as
    ``(reading, value, emitting reading, repaired)``, the new buffer and the
    new deadline (None when idle).
    """
    lo, hi = r[10], r[11]
    limits = _limits(lo, hi)
    if deadline is None:
        if not limits or _band(lo, r[9], hi):
            return [(r, r[9], r, False)], [], None
        return [], [r], r[7] + hold_ms
    if r[7] <= deadline:
        return [], buf + [r], deadline
    last_v, close_v = buf[-1][9], r[9]
    ok = limits and (_band(lo, last_v, hi) if both_bounds_on_last else bool(last_v < hi and close_v > lo))
    values = _repair(buf, lo, hi) if ok else [b[9] for b in buf]
    return [(b, v, r, ok) for b, v in zip(buf, values)], [], None


def hold_despike(batches: Iterable[pa.RecordBatch], hold_ms: int = HOLD_MS, flush_open: bool = False,
                 reprocess_closer: bool = False, both_bounds_on_last: bool = False, keep_open: bool = False) -> Iterator[pa.RecordBatch]:
    """Hold-and-repair despiking over rows sorted by sensor and arrival order.

    Idle: a reading in band (``burr_min < v < burr_max``), or with a missing
    limit, is emitted.  Otherwise it opens a hold with
    ``deadline = time + hold_ms`` and is buffered; every reading with
    ``time <= deadline`` joins the buffer.  The first later reading closes the
    hold: with both limits, the last buffered value below ``burr_max`` and the
    closing value above ``burr_min``, the buffer is repaired; either way it is
    emitted under the closing packet.  The closing reading itself is dropped
    and an unclosed hold emits nothing, as in the original; ``reprocess_closer``
    and ``flush_open`` change that, and ``both_bounds_on_last`` tests the last
    buffered value against both limits.  With ``keep_open`` readings of holds
    that are still open come as they are, with ``emit_seq`` -1.
    """
    key, buf, deadline, seq, held = None, [], None, 0, None
    for batch in batches:
        # The readings of an open hold come again as the first rows, so that every row has a place in this batch.
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        start, n = len(rows) - len(batch), len(rows)
        buf = [(k, *r[1:]) for k, r in enumerate(buf)]
        column = lambda name: rows.column(name).to_numpy()
        sid, times, v, lo, hi = (column(c) for c in ("sensor_id", "time", "v", "burr_min", "burr_max"))
        direct, stops = _idle_path([sid, *[None] * 8, v, lo, hi])
        out = _Emitted(seq)
        i = start
        while i < n:
            if sid[i] != key:
                if flush_open and buf:
                    out.held([(r, r[9], buf[-1], False) for r in buf])
                elif keep_open:
                    out.open(buf)
                key, buf, deadline = sid[i], [], None
            if deadline is None and direct[i]:
                k = np.searchsorted(stops, i, side="right")
                j = int(stops[k]) if k < len(stops) else n
                out.passed(i, j)
                i = j
                continue
            r = (i, *[None] * 6, times[i], None, v[i], lo[i], hi[i])
            was_open = deadline is not None
            emitted, buf, deadline = hold_step(r, buf, deadline, hold_ms, both_bounds_on_last)
            out.held(emitted)
            if was_open and deadline is None and reprocess_closer:
                emitted, buf, deadline = hold_step(r, buf, deadline, hold_ms, both_bounds_on_last)
                out.held(emitted)
            i += 1
        yield out.batch(rows, v)
        seq = out.seq
        held = rows.take(pa.array([r[0] for r in buf], pa.int64())).combine_chunks().to_batches()[0] if buf else None
    if (flush_open or keep_open) and buf:
        out, buf = _Emitted(seq), [(k, *r[1:]) for k, r in enumerate(buf)]
        if flush_open:
            out.held([(r, r[9], buf[-1], False) for r in buf])
        else:
            out.open(buf)
        yield out.batch(pa.Table.from_batches([held]), held.column("v").to_numpy(zero_copy_only=False))


class _Emitted:
    """Readings that a batch emits, by their places and those of their emitting readings."""

    def __init__(self, seq: int) -> None:
        self.seq, self.parts = seq, []

    def passed(self, i: int, j: int) -> None:
        """Rows ``i`` to ``j`` as they are, each under its own packet."""
        own = np.arange(i, j)
        self.parts.append((own, own, None, False, np.arange(self.seq, self.seq + j - i)))
        self.seq += j - i

    def held(self, emitted: list[tuple]) -> None:
        """Readings that one later reading releases, as ``hold_step`` returns them."""
        if emitted:
            places, values, by, repaired = zip(*[(r[0], value, e[0], ok) for r, value, e, ok in emitted])
            self.parts.append((places, by, values, repaired[0], [self.seq] * len(places)))
            self.seq += 1

    def open(self, buf: list[tuple]) -> None:
        places = [r[0] for r in buf]
        self.parts.append((places, places, None, False, [-1] * len(places)))

    def batch(self, rows: pa.Table, v: np.ndarray) -> pa.RecordBatch:
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        own, by, seqs = (join([p[k] for p in self.parts]) for k in (0, 1, 4))
        value, repaired, at = v[own].astype(np.float32), np.zeros(len(own), bool), 0
        for places, _, values, ok, _ in self.parts:
            if values is not None:
                value[at:at + len(places)], repaired[at:at + len(places)] = values, ok
            at += len(places)
        made = {"value": pa.array(value), "repaired": pa.array(repaired), "emit_seq": pa.array(seqs)}
        emitter = {"emit_topic": "topic", "emit_partition": "kafka_partition", "emit_offset": "kafka_offset", "emit_rtime": "rtime",
                   "emit_ingest_ms": "ingest_ms"}
        of_own, of_emitter = rows.take(pa.array(own)), rows.take(pa.array(by))
        columns = {c: made[c] if c in made else of_emitter.column(emitter[c]) if c in emitter else of_own.column(c) for c in HOLD_TYPES}
        return pa.table({c: x.cast(HOLD_TYPES[c]) for c, x in columns.items()}).combine_chunks().to_batches(max_chunksize=len(own) or None)[0] if len(own) else (
            pa.RecordBatch.from_pylist([], pa.schema(HOLD_TYPES)))


def _idle_path(cols: list) -> tuple[np.ndarray, np.ndarray]:
    """Rows that an idle sensor emits at once, and where it cannot go on so: out of band, or a new sensor starts."""
    sid, v, lo, hi = cols[0], *(c.astype(np.float64) for c in cols[9:12])
    with np.errstate(invalid="ignore"):
        direct = np.isnan(lo) | np.isnan(hi) | ((lo < v) & (v < hi))
    change = np.ones(len(sid), dtype=bool)
    change[1:] = sid[1:] != sid[:-1]
    return direct, np.flatnonzero(~direct | change)


def walked_holds(ordered: DataFrame, hold_ms: int = HOLD_MS, **options) -> DataFrame:
    """``hold_despike`` over sorted readings.  A missing value is NaN."""
    return ordered.mapInArrow(lambda it: hold_despike(it, hold_ms, **options), HOLD_SCHEMA).withColumn("value", nan_if_missing("value"))


def nan_if_missing(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(float("nan")).cast("float"))


def despike_hold(readings: DataFrame, hold_ms: int = HOLD_MS, partitions: int | None = None, **options) -> DataFrame:
    """Hold-and-repair despiking of readings (columns ``HOLD_INPUT``) per sensor in arrival order.

    Adds the emitting packet (``emit_*``) and ``emit_seq``, the emission order
    within the sensor's partition.
    """
    ordered = in_order(readings.select(*HOLD_INPUT), "sensor_id",
                       ["ingest_ms", "topic", "kafka_partition", "kafka_offset", "pos"], partitions)
    return walked_holds(ordered, hold_ms, **options)


def further_channels() -> Column:
    """Values after the first as text, null if there are none: NaN stays apart from null on the way through pandas."""
    rest = F.slice("values", 2, F.greatest(F.size("values") - 1, F.lit(0)))
    return F.when(F.size("values") > 1, F.array_join(F.transform(rest, lambda x: x.cast("string")), ","))


def all_channels() -> Column:
    """The values of a reading from its first, ``value``, and the text of ``further_channels``."""
    rest = F.transform(F.split("channels", ","), lambda x: x.cast("float"))
    return F.concat(F.array("value"), F.coalesce(rest, F.array().cast("array<float>")))


RELEASE_SCHEMA = ("sensor_id string, topic string, kafka_partition int, kafka_offset bigint, pos int, ingest_ms bigint, rtime bigint, "
                  "time bigint, level int, v float, burr_min double, burr_max double, channels string, value float, outcome string")


def release_holds(batches: Iterator[pd.DataFrame], now: int, timeout_ms: int, hold_ms: int = HOLD_MS) -> Iterator[pd.DataFrame]:
    """Hold-and-repair despiking that loses no reading, over rows sorted by sensor and arrival order.

    The reading that closes a hold is handled next, as when idle.  A hold
    expires ``timeout_ms`` after the arrival of the reading that opened it, at
    the sensor's first later packet or, without one, when ``now`` has passed
    that time.  ``outcome`` is ``passed``, ``repaired``, ``released`` or
    ``expired``; readings of holds that are still open come as ``open``.
    """
    names = [c.split()[0] for c in RELEASE_SCHEMA.split(", ")]
    key, buf, deadline = None, [], None

    def as_sent(rows: list[tuple], outcome: str) -> list[tuple]:
        return [(*r, r[9], outcome) for r in rows]

    def left_open() -> list[tuple]:
        return as_sent(buf, "expired" if buf and now > buf[0][5] + timeout_ms else "open")

    for pdf in batches:
        cols = [pdf[c].to_numpy() for c in HOLD_INPUT]
        direct, stops = _idle_path(cols)
        held, out, i = np.zeros(len(pdf), dtype=bool), [], 0
        while i < len(pdf):
            if cols[0][i] != key:
                out.extend(left_open())
                key, buf, deadline = cols[0][i], [], None
            if buf and cols[5][i] > buf[0][5] + timeout_ms:
                out.extend(as_sent(buf, "expired"))
                buf, deadline = [], None
            if deadline is None and direct[i]:
                k = np.searchsorted(stops, i, side="right")
                i = int(stops[k]) if k < len(stops) else len(pdf)
                continue
            emitted, buf, deadline = hold_step(tuple(c[i] for c in cols), buf, deadline, hold_ms)
            if emitted:
                out.extend((*r, value, "repaired" if ok else "released") for r, value, _, ok in emitted)
            else:
                held[i] = True
                i += 1
        yield pdf.loc[~held, HOLD_INPUT].assign(value=pdf["v"], outcome="passed")
        if out:
            yield pd.DataFrame(out, columns=names)
    if buf:
        yield pd.DataFrame(left_open(), columns=names)


def between_holds(readings: DataFrame, hold_ms: int = HOLD_MS, slice_ms: int = SLICE_MS, divide=in_stretches) -> DataFrame:
    """Readings (columns ``HOLD_INPUT``) in arrival order, divided where no hold can be open."""
    v, lo, hi = (F.col(c) for c in ("v", "burr_min", "burr_max"))
    passes = F.coalesce(F.isnan(lo) | F.isnan(hi) | (gt(v, lo) & lt(v, hi)), F.lit(True))
    return divide(readings.select(*HOLD_INPUT), ORDER, F.when(~passes, F.col("time") + hold_ms), F.when(passes, F.col("time")),
                  cut_after=True, slice_ms=slice_ms)


def released_holds(readings: DataFrame, now: int, timeout_ms: int, hold_ms: int = HOLD_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """``release_holds`` over readings (columns ``HOLD_INPUT``); a busy sensor's series is shared by several tasks."""
    walked = between_holds(readings, hold_ms, slice_ms, in_whole_stretches).mapInPandas(lambda it: release_holds(it, now, timeout_ms, hold_ms), RELEASE_SCHEMA)
    return walked.withColumns({"v": nan_if_missing("v"), "value": nan_if_missing("value")})


# ------------------------------------------------------------------ last good reading

ORDER = ["ingest_ms", "topic", "kafka_partition", "kafka_offset", "pos"]
LAST_GOOD_INPUT = ["sensor_id", *ORDER, "time", "level", "values", "burr_min", "burr_max", SLICE]
EXCURSION_SCHEMA = (f"sensor_id string, ingest_ms bigint, topic string, kafka_partition int, kafka_offset bigint, pos int, time bigint, "
                    f"level int, values array<float>, {SLICE} bigint, begun struct<time:bigint,level:int,values:array<float>>, "
                    "failed boolean, ref struct<time:bigint,level:int,values:array<float>>")


def excursions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tests out-of-band readings against the last good reading, over rows sorted by excursion and arrival.

    An excursion is a run of out-of-band readings after the same in-band one,
    whose value comes as ``start``.  A reading passes if its difference to the
    last good value lies in band, and then is the last good one itself.  Adds
    ``failed`` and ``ref``, the last good reading before each row, null while
    that is still the one before the excursion.
    """
    kept = ["time", "level", "values"]
    excursion, good, at, carried = None, None, -1, None
    for batch in batches:
        names = batch.schema.names
        own = pa.StructArray.from_arrays([batch.column(names.index(c)) for c in kept], kept)
        source = pa.concat_arrays([own.slice(0, 1) if carried is None else carried, own])
        groups, v, start, lo, hi = (batch.column(names.index(c)).to_numpy(zero_copy_only=False) for c in ("excursion", "v", "start", "burr_min", "burr_max"))
        failed, refs = np.zeros(len(v), bool), np.zeros(len(v), np.int64)
        for i in range(len(v)):
            if groups[i] != excursion:
                excursion, good, at = groups[i], start[i], -1
            refs[i] = at
            failed[i] = not _band(lo[i], np.float32(v[i] - good), hi[i])
            if not failed[i]:
                good, at = v[i], i + 1
        if at >= 0:
            carried, at = source.slice(at, 1), 0
        ref = source.take(pa.array(refs, mask=refs < 0))
        rest = [batch.column(names.index(c.split()[0])) for c in EXCURSION_SCHEMA.split(", ")[:-2]]
        yield pa.RecordBatch.from_arrays([*rest, pa.array(failed), ref], [c.split()[0] for c in EXCURSION_SCHEMA.split(", ")])


def despike_last_good(readings: DataFrame) -> DataFrame:
    """Replaces the first reading of a jump with the last good reading; ``readings`` has the columns ``LAST_GOOD_INPUT``.

    A reading in band is emitted and becomes the last good one (at first that is
    the sensor's first reading), and so does one whose difference to it lies in
    band.  One that fails this test is replaced by the last good reading, unless
    the out-of-band reading before it failed too.  Readings without both limits
    pass.  Only out-of-band readings are walked one by one, each excursion on its
    own, so a busy sensor's work spreads over tasks.
    """
    v, lo, hi = F.get("values", 0), F.col("burr_min"), F.col("burr_max")
    limited = lo.isNotNull() & hi.isNotNull() & ~F.isnan(lo) & ~F.isnan(hi)
    every = readings.select(*LAST_GOOD_INPUT).withColumn("_out", limited & ~(gt(v, lo) & lt(v, hi)))
    whole = F.struct(*ORDER, "time", "level", "values")
    r = with_earlier(every, "sensor_id", ORDER, whole, limited & ~F.col("_out"), 1, "_good", first="_first")
    out = r.where("_out").withColumn("_start", F.coalesce(F.get("_good", 0), F.col("_first"))).withColumns({
        "excursion": F.xxhash64("sensor_id", *[F.col(f"_start.{c}") for c in ORDER]), "v": v, "start": F.get("_start.values", 0),
        "begun": F.struct("_start.time", "_start.level", "_start.values")})
    walked = (out.select(*LAST_GOOD_INPUT, "excursion", "v", "start", "begun").repartition("excursion")
              .sortWithinPartitions("excursion", *ORDER).mapInArrow(excursions, EXCURSION_SCHEMA))
    judged = with_earlier(walked, "sensor_id", ORDER, F.col("failed"), F.lit(True), 1, "_before")
    replaced = F.col("failed") & ~F.coalesce(F.get("_before", 0), F.lit(False))
    judged = judged.withColumn("repeated_ref", replaced).withColumn(
        "emitted", F.when(F.col("repeated_ref"), F.coalesce("ref", "begun")).otherwise(F.struct("time", "level", "values")))
    direct = every.where("not _out").select("*", F.struct("time", "level", "values").alias("emitted"), F.lit(False).alias("repeated_ref"))
    columns = ["sensor_id", *ORDER[1:], *[F.col(f"emitted.{c}").alias(f"out_{c}") for c in ("time", "level", "values")], "repeated_ref"]
    return direct.select(*columns).unionByName(judged.select(*columns))


# ------------------------------------------------------------------ alarm throttling

def throttle(batches: Iterable[pa.RecordBatch], spacing_ms: int = ALARM_SPACING_MS, mark: str | None = None) -> Iterator[pa.RecordBatch]:
    """Keeps a sensor's first alarm, then only alarms whose packet receive time passes the last kept
    alarm's sample time plus ``spacing_ms``.  Level is not considered.  With ``mark``, a boolean column that
    tells alarms from other rows, all rows stay and it becomes true for the kept alarms alone."""
    key, nxt = None, None
    for batch in batches:
        at = batch.schema.names.index
        sid, rt, t = (batch.column(at(c)).to_numpy(zero_copy_only=False) for c in ("sensor_id", "rtime", "time"))
        keep = np.zeros(len(sid), dtype=bool)
        for i in range(len(sid)) if mark is None else np.flatnonzero(batch.column(at(mark)).fill_null(False).to_numpy(zero_copy_only=False)):
            if sid[i] != key:
                key, nxt = sid[i], None
            if nxt is None or rt[i] > nxt:
                keep[i] = True
                nxt = int(t[i]) + spacing_ms
        yield batch.filter(pa.array(keep)) if mark is None else batch.set_column(at(mark), mark, pa.array(keep))


def throttle_alarms(alarms: DataFrame, order: list[str], spacing_ms: int = ALARM_SPACING_MS, mark: str | None = None,
                    slice_ms: int | None = STRETCH_MS, partitions: int | None = None) -> DataFrame:
    """Throttles alarms (with ``sensor_id``, ``rtime``, ``time``) per sensor in the given arrival order.

    Without ``slice_ms`` each sensor's alarms stay in one task, which plans
    faster and suits alarms that are few among the readings.
    """
    alarm = F.lit(True) if mark is None else F.col(mark)
    ordered = in_order(alarms, "sensor_id", order, partitions) if slice_ms is None else in_stretches(
        alarms, order, F.when(alarm, F.col("time") + spacing_ms), F.when(alarm, F.col("rtime")), slice_ms=slice_ms, partitions=partitions)
    return ordered.mapInArrow(lambda it: throttle(it, spacing_ms, mark), alarms.schema)
