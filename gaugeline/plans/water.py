"""Water job: range rejects, three-point despiking, trend and step alarms,
time-of-day grading, the merged alarm feed and the recent series.

The three-point test looks only at the three previous raw readings, and its
repairs never feed back, so every reading gets those three handed over and all
decisions are column expressions.  One pass (``graded_steps``) gives each reading
its test case, repaired value and level, and ``alarms`` unfolds all alarms that
it raises.  Packets are divided by sensor and slice of arrival time, so a busy
sensor's readings are shared by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.columns import first_value, DEFAULT_UTC_OFFSET_MS
from gaugeline.operators import config as cfg
from gaugeline.operators import grading as gr
from gaugeline.operators.joins import small_side
from gaugeline.operators.series import SLICE, SLICE_MS, partitioned, partitions_for, slice_of, with_earlier
from gaugeline.plans.outputs import published
from gaugeline.plans.readings import KEY, WATER_FIELDS, latest_n, out_of_range, raw_output, recent_members
from gaugeline.sources.packets import COORDINATES, read_packets, read_table, unpack

WATER_PREFIX = "tlm.water"
ARRIVAL = ["ingest_ms", "topic", "kafka_partition", "kafka_offset", "pos"]
TREND_RUN = 5
#: What the three-point test compares and may emit of a reading.
COMPARED = ["v", "time", "level", "values"]
ALARM_COLUMNS = [*KEY, "pos", "trigger_pos", "time", "level", "values"]


def water_readings(packets: DataFrame, changes: DataFrame, dedup: bool = True, skip_muted: bool = False,
                   slice_ms: int = SLICE_MS) -> DataFrame:
    """Distinct water readings (partitioned by sensor and slice) with limits, rules, status and reject flags.

    Each reading also carries the entry two positions earlier in its packet
    (``prev2_*``), which trend and step alarms name; it is read from the
    packet's entry array, so no window over the packet is needed.  With
    ``skip_muted`` packets of muted sensors are left out before any test.
    """
    p = partitioned(packets.withColumn(SLICE, slice_of("ingest_ms", slice_ms)), partitions_for(packets), "sensor_id", SLICE)
    if dedup:
        p = p.dropDuplicates(["sensor_id", SLICE, *COORDINATES])
    p = cfg.attach_asof(p, cfg.validity(cfg.water_events(changes)), "sensor_id", "ingest_ms", WATER_FIELDS,
                        change_id_as="water_change_id")
    p = cfg.attach_asof(p, cfg.validity(cfg.schedule_events(changes)), "sensor_id", "ingest_ms", ["rules"],
                        change_id_as="rules_change_id")
    p = cfg.attach_status(p, changes)
    if skip_muted:
        p = p.filter(F.col("status").isNull() | F.col("status").isin("3", "2"))
    limits = F.col("burr_min").isNotNull() & F.col("burr_max").isNotNull()
    p = p.withColumn("entries", F.transform("entries", lambda e, i: F.struct(
        e["time"].alias("time"), e["level"].alias("level"), e["values"].alias("values"),
        F.get(F.col("entries"), i - 2).alias("prev2"))))
    r = unpack(p, [*KEY, "ingest_ms", SLICE, *WATER_FIELDS, "rules", "status"])
    v = first_value()
    return (r.withColumn("v", v)
            .withColumn("has_values", F.size("values") > 0)
            .withColumn("rejected", F.col("has_values") & out_of_range(v))
            .withColumn("eligible", F.col("has_values") & limits & ~F.col("rejected"))
            .withColumn("unlimited", F.col("has_values") & ~limits)
            .withColumn("alarms", F.col("status").isNull() | F.col("status").isin("3", "2"))
            .withColumn("prev2_time", F.col("prev2.time"))
            .withColumn("prev2_values", F.col("prev2.values"))
            .withColumn("prev2_level", F.when((F.size("prev2.values") > 0) & out_of_range(F.get("prev2.values", 0)), 9)
                        .otherwise(F.col("prev2.level")))
            .drop("prev2"))


def _le(x: Column, d: Column) -> Column:
    return F.coalesce((x <= d) & ~F.isnan(x), F.lit(False))


def _ge0(x: Column) -> Column:
    # Spark orders NaN above every number; a NaN product is not a trend.
    return F.coalesce((x >= 0) & ~F.isnan(x), F.lit(False))


def three_point(readings: DataFrame, keep_b_time: bool = False, earlier: DataFrame | None = None) -> DataFrame:
    """Five-case three-point test of each eligible reading ``e`` against the three before it.

    ``a, b, c`` are the three previous eligible raw values, oldest first, and
    ``d = abs(burr_max)``.  Cases: 1 steady ``|b-a| <= d`` emits ``b``; 2 spike
    ``|c-a| <= d`` emits ``(a+c)/2`` at ``e``'s time; 3 step ``|c-b| <= d`` emits
    ``b``; 4 trend ``(b-a)(c-b) >= 0`` emits ``b``; 5 zigzag emits ``a`` at
    ``e``'s time.  Readings without both spike limits pass as case 0.  With
    ``keep_b_time`` repairs keep ``b``'s time and channels instead of ``e``'s.

    Every reading stays; ``case`` is null where the test emits nothing: for
    rejected and empty readings and for a sensor's first three eligible ones.
    ``earlier`` has the last eligible readings of each sensor before these, as
    ``last_eligible`` gives them.
    """
    r = with_earlier(readings, "sensor_id", ARRIVAL, F.struct(*COMPARED), F.col("eligible"), 3, "_before")
    if earlier is not None:
        r = r.join(small_side(earlier.select("sensor_id", F.col("last").alias("_earlier")), 200_000), "sensor_id", "left")
        r = r.withColumn("_before", _last_three(F.concat(F.coalesce("_earlier", F.array()), "_before"))).drop("_earlier")
    a, b, c = (F.get("_before", k) for k in range(3))
    return cased(r, a, b, c, keep_b_time).drop("_before")


def _last_three(values: Column) -> Column:
    return F.slice(values, F.greatest(F.size(values) - 3, F.lit(0)) + 1, 3)


def last_eligible(readings: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each sensor's last three eligible readings as the array ``last``, oldest first, after those in ``earlier``."""
    newest = Window.partitionBy("sensor_id").orderBy(*[F.desc(c) for c in ARRIVAL])
    r = readings.where("eligible").select("sensor_id", *ARRIVAL, F.struct(*COMPARED).alias("own"))
    r = r.withColumn("_rank", F.row_number().over(newest)).where("_rank <= 3")
    found = r.groupBy("sensor_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("_rank", "own")), asc=False), lambda x: x["own"]).alias("_new"))
    every = F.concat(F.coalesce("last", F.array()), F.coalesce("_new", F.array()))
    return earlier.join(found, "sensor_id", "full").select("sensor_id", _last_three(every).alias("last"))


def cased(r: DataFrame, first: Column, second: Column, third: Column, keep_b_time: bool = False) -> DataFrame:
    """Add ``case``, ``out_time``, ``out_level`` and ``out_values`` from the three readings before each."""
    a, b, c = first["v"], second["v"], third["v"]
    d = F.abs(F.col("burr_max"))
    case = (F.when(_le(F.abs((b - a).cast("float")), d), 1)
            .when(_le(F.abs((c - a).cast("float")), d), 2)
            .when(_le(F.abs((c - b).cast("float")), d), 3)
            .when(_ge0(((b - a).cast("float") * (c - b).cast("float")).cast("float")), 4)
            .otherwise(5))
    mid = F.array((((a + c).cast("float")) / 2).cast("float"))
    r = r.withColumn("case", F.when(F.col("unlimited"), 0).when(F.col("eligible") & third.isNotNull(), case))
    is_b = F.col("case").isin(1, 3, 4)
    of_b = F.col("case").isin(1, 2, 3, 4, 5) if keep_b_time else is_b
    return (r.withColumn("out_time", F.when(of_b, second["time"]).otherwise(F.col("time")))
            .withColumn("out_level", F.when(of_b, second["level"]).otherwise(F.col("level")))
            .withColumn("out_values", F.when(is_b, second["values"]).when(F.col("case") == 2, mid)
                        .when(F.col("case") == 5, F.array(a)).otherwise(F.col("values"))))


def despike(packets: DataFrame, changes: DataFrame, slice_ms: int = SLICE_MS, **options) -> DataFrame:
    """Readings that the three-point test emits."""
    return three_point(water_readings(packets, changes, slice_ms=slice_ms), **options).filter(F.col("case").isNotNull())


def water_despike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water readings after the five-case three-point despiking test, with the case applied."""
    d = despike(read_packets(spark, data_dir, WATER_PREFIX), read_table(spark, data_dir, "config_changes"))
    return d.select(*KEY, "pos", "case", F.col("out_time").alias("time"), F.col("out_level").alias("level"),
                    F.col("out_values").alias("values"))


def graded_steps(tested: DataFrame, run_length: int = TREND_RUN, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Add to tested readings the level of their repaired value and the marks ``trend`` and ``step``.

    A mark is set at every ``run_length``-th consecutive trend or step case of a
    packet; readings that the test does not emit change nothing.  Levels are
    outer bands of the rule for the reading's own time in its packet's rule list.
    From a packet's first emitted reading without a rule on, rows are ungraded.
    """
    packet = Window.partitionBy("sensor_id", SLICE, *COORDINATES).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    case = F.col("case")
    rule = gr.rule_for_time(F.col("rules"), F.col("out_time"), utc_offset_ms)
    t = tested.withColumn("_rule", F.when(case.isNotNull(), rule)).select(
        "*", *[F.count(F.when(case == k, 1)).over(packet).alias(f"_n{k}") for k in (3, 4)],
        F.max(case.isNotNull() & F.col("_rule").isNull()).over(packet).alias("_unruled"))
    # Cases of the kind since the last one of another kind.
    since = {k: F.col(f"_n{k}") - F.coalesce(F.max(F.when((case > 0) & (case != k), F.col(f"_n{k}"))).over(packet), F.lit(0))
             for k in (3, 4)}
    fires = lambda k: F.coalesce((case == k) & (F.col(f"_since{k}") % run_length == 0) & (F.col("pos") >= 2), F.lit(False))
    t = t.select("*", *[n.alias(f"_since{k}") for k, n in since.items()])
    limits = {k: F.col("_rule")[k] for k in cfg.THRESHOLDS}
    level = gr.outer_bands(first_value("out_values"), *[limits[k] for k in ("u1", "d1", "u2", "d2", "u3", "d3")])
    return (t.withColumn("graded", case.isNotNull() & ~F.col("_unruled")).withColumn("trend", fires(4)).withColumn("step", fires(3))
            .withColumn("out_level", F.when(F.col("graded"), level).otherwise(F.col("out_level")))
            .drop("_rule", "_unruled", "_n3", "_n4", "_since3", "_since4"))


FEED_COLUMNS = ["kind", *KEY, "pos", "trigger_pos", "time", "level", "values"]


def alarms(steps: DataFrame) -> DataFrame:
    """All alarms that readings raise, whatever the device status: range, trend, step and threshold.

    Trend and step alarms name the packet's entry two positions before the
    triggering reading, rejected readings included, with its level as sent or 9
    when rejected.
    """
    alarm = lambda kind, pos, *of: F.struct(F.lit(kind).alias("kind"), pos.cast("int").alias("pos"), F.col("pos").alias("trigger_pos"),
                                            *[F.col(c).alias(n) for c, n in zip(of, ("time", "level", "values"))])
    steps = steps.withColumn("_nine", F.lit(9))
    pos, earlier = F.col("pos"), ("prev2_time", "prev2_level", "prev2_values")
    raised = F.array(
        F.when(F.col("rejected"), alarm("range", pos, "time", "_nine", "values")),
        F.when(F.col("trend"), alarm("trend", pos - 2, *earlier)), F.when(F.col("step"), alarm("step", pos - 2, *earlier)),
        F.when(F.col("graded") & (F.col("out_level") > 0), alarm("threshold", pos, "out_time", "out_level", "out_values")))
    return steps.select(*KEY, "alarms", F.explode(F.filter(raised, lambda a: a.isNotNull())).alias("a")).select(*KEY, "alarms", "a.*")


def _steps(packets: DataFrame, changes: DataFrame, run_length: int = TREND_RUN, **options) -> DataFrame:
    return graded_steps(three_point(water_readings(packets, changes, **options)), run_length)


def _run_alarms(spark: SparkSession, data_dir: str, kind: str, run_length: int) -> DataFrame:
    steps = _steps(read_packets(spark, data_dir, WATER_PREFIX), read_table(spark, data_dir, "config_changes"), run_length)
    return alarms(steps).filter(F.col("kind") == kind).select(*ALARM_COLUMNS)


def trend_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water trend alarms: every fifth consecutive rising or falling step within a packet."""
    return _run_alarms(spark, data_dir, "trend", TREND_RUN)


def step_alarms(spark: SparkSession, data_dir: str, run_length: int = TREND_RUN) -> DataFrame:
    """Water step alarms: every ``run_length``-th consecutive level step within a packet."""
    return _run_alarms(spark, data_dir, "step", run_length)


def alarm_feed(packets: DataFrame, changes: DataFrame) -> DataFrame:
    """Range, trend, step and threshold alarms in one feed, for packets whose status routes alarms."""
    return alarms(_steps(packets, changes)).filter("alarms").select(*FEED_COLUMNS)


def water_alarm_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water alarm output: range, trend, step and threshold alarms merged, duplicates kept."""
    return alarm_feed(read_packets(spark, data_dir, WATER_PREFIX), read_table(spark, data_dir, "config_changes"))


JOB_COLUMNS = [*KEY, "pos", "time", "level", "values"]


def run(packets: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """All water outputs: raw, processed (despiked and graded, normal status), alarms and the recent series.

    Packets of muted sensors go to the raw output only and never enter the three-point test.
    """
    packets = packets.filter(F.col("topic").startswith(WATER_PREFIX))
    steps = _steps(packets, changes, skip_muted=True)
    emitted = steps.filter(F.col("case").isNotNull()).select(
        *KEY, "pos", "ingest_ms", "status", F.col("out_time").alias("time"), F.col("out_level").alias("level"),
        F.col("out_values").alias("values"), F.lit("water").alias("domain"))
    normal = F.col("status").isNull() | (F.col("status") == "3")
    return {"raw": raw_output(packets), "processed": emitted.filter(normal).select(*JOB_COLUMNS),
            "alarms": alarms(steps).select(*FEED_COLUMNS), "recent": latest_n(recent_members(emitted))}


def water_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the water job's outputs and return processed readings and the alarm feed as one table."""
    out = published(spark, run(read_packets(spark, data_dir, WATER_PREFIX), read_table(spark, data_dir, "config_changes")),
                    "water-job", out_dir)
    proc = out["processed"].select(F.lit("processed").alias("output"), F.lit(None).cast("string").alias("kind"), *JOB_COLUMNS)
    return proc.unionByName(out["alarms"].select(F.lit("alarm").alias("output"), "kind", *JOB_COLUMNS))
