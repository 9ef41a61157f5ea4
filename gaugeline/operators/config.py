"""Per-node configuration from the configuration change log.

The change log holds one row per add, update or remove of a node's JSON
document.  Each family of settings (bridge spike band and thresholds, gas
thresholds, water limits, time-of-day schedules, legacy documents, device
status) is read from its own section of the document.  A family's *relevant*
events are the adds and updates that carry a usable section and the removes;
every other event changes nothing.

Three shapes are derived from the relevant events:

* the current value per node (``current``): the last relevant event by
  ``change_id`` wins, and a remove leaves no row;
* validity intervals (``validity``): each relevant event holds from its
  ``changed_ms`` until the next relevant event of the node;
* an as-of join (``attach_asof``): a row sees the value in force at a given
  time, which is how a reading meets the configuration of its moment.

All of it is a handful of aggregates and small windows over the change log,
whose size grows with the number of configuration edits, not with readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.columns import json_double, json_long
from gaugeline.operators.joins import small_side

# Top-level keys read from a configuration document; each is kept as raw JSON text.
DOCUMENT_SCHEMA = (
    "struct<bridge_dynamic:string,gas_fixation:string,sensorRangeValue:string,statics:string,"
    "status:string,dynamic:string,burrMin:string,burrMax:string,zero:string,alarmInterval:string,"
    "alarmConfigs:string,_corrupt_record:string>"
)

# The six alarm thresholds: level 1 (outermost) to 3, upper and lower.
THRESHOLD_KEYS = {
    "u1": "alarmFirstLevelUp",
    "d1": "alarmFirstLevelDown",
    "u2": "alarmSecondLevelUp",
    "d2": "alarmSecondLevelDown",
    "u3": "alarmThirdLevelUp",
    "d3": "alarmThirdLevelDown",
}
THRESHOLDS = list(THRESHOLD_KEYS)

# Section of the document that configures each domain.
DOMAIN_SECTION = {
    "bridge": "bridge_dynamic",
    "gas": "gas_fixation",
    "water": "sensorRangeValue",
    "heat": "statics",
    "drain": "statics",
}

KEY_COLUMNS = ["node", "change_id", "changed_ms", "domain", "is_set"]


def parse_documents(changes: DataFrame) -> DataFrame:
    """Adds ``doc`` (top-level sections as JSON text) and ``parsed`` (the text is a JSON object)."""
    doc = F.from_json(F.col("json"), DOCUMENT_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    return (changes.withColumn("doc", doc)
            .withColumn("parsed", F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()))


def _is_object(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))


def _is_array(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("["), F.lit(False))


def has_section(section: str) -> Column:
    """The parsed document carries a non-null value under ``section``."""
    return F.col("parsed") & F.col(f"doc.{section}").isNotNull()


def _upsert() -> Column:
    return F.col("op").isin("added", "updated")


def _section_map(section: str) -> Column:
    return F.from_json(F.col(f"doc.{section}"), "map<string,string>")


def _relevant(changes: DataFrame, domains: list[str], is_set: Column, fields: dict[str, Column]) -> DataFrame:
    parsed = parse_documents(changes.filter(F.col("domain").isin(*domains)))
    return (parsed
            .withColumn("is_set", F.coalesce(_upsert() & F.col("parsed") & is_set, F.lit(False)))
            .filter(F.col("is_set") | (F.col("op") == "removed"))
            .select("node", "change_id", "changed_ms", "domain", "is_set",
                    *[F.when(F.col("is_set"), c).alias(n) for n, c in fields.items()]))


def bridge_events(changes: DataFrame) -> DataFrame:
    """Relevant events of the bridge spike band, zero offset and thresholds."""
    m = _section_map("bridge_dynamic")
    fields = {"burr_min": json_double(m["burrMin"]), "burr_max": json_double(m["burrMax"]),
              "zero": json_double(m["zero"])}
    fields.update({k: json_double(m[v]) for k, v in THRESHOLD_KEYS.items()})
    return _relevant(changes, ["bridge"], _is_object(F.col("doc.bridge_dynamic")) & m.isNotNull(), fields)


def gas_events(changes: DataFrame) -> DataFrame:
    """Relevant events of the fixed gas thresholds."""
    m = _section_map("gas_fixation")
    fields = {k: json_double(m[v]) for k, v in THRESHOLD_KEYS.items()}
    return _relevant(changes, ["gas"], _is_object(F.col("doc.gas_fixation")) & m.isNotNull(), fields)


def water_events(changes: DataFrame) -> DataFrame:
    """Relevant events of the water spike limits and instrument range."""
    m = _section_map("sensorRangeValue")
    fields = {"burr_min": json_double(m["burrMin"]), "burr_max": json_double(m["burrMax"]),
              "range_min": json_double(m["sensorRangeMin"]), "range_max": json_double(m["sensorRangeMax"])}
    return _relevant(changes, ["water"], _is_object(F.col("doc.sensorRangeValue")) & m.isNotNull(), fields)


RULE_TYPE = ("array<struct<start_time:bigint,end_time:bigint,u1:double,d1:double,u2:double,d2:double,"
             "u3:double,d3:double>>")


def _rules(text: Column, start_key: str, end_key: str) -> Column:
    """A JSON array of threshold objects as ``array<struct<start_time, end_time, u1..d3>>`` in list order."""
    arr = F.from_json(text, "array<map<string,string>>")
    return F.transform(arr, lambda r: F.struct(
        json_long(r[start_key]).alias("start_time"), json_long(r[end_key]).alias("end_time"),
        *[json_double(r[v]).alias(k) for k, v in THRESHOLD_KEYS.items()]))


def schedule_events(changes: DataFrame, domains: tuple[str, ...] = ("water", "heat", "drain")) -> DataFrame:
    """Relevant events of the ordered time-of-day threshold rules (``statics``)."""
    text = F.col("doc.statics")
    rules = _rules(text, "staTime", "endTime")
    return _relevant(changes, list(domains), _is_array(text) & (F.size(rules) > 0), {"rules": rules})


def legacy_events(changes: DataFrame) -> DataFrame:
    """Relevant events of legacy whole-document configurations."""
    dyn = F.from_json(F.col("json"), "struct<dynamic:boolean>")
    raw_dyn = F.col("doc.dynamic")
    fields = {
        "dynamic": F.when(raw_dyn.isin("true", "false"), dyn["dynamic"]),
        "burr_min": json_double(F.col("doc.burrMin")),
        "burr_max": json_double(F.col("doc.burrMax")),
        "zero": json_double(F.col("doc.zero")),
        "alarm_interval": json_long(F.col("doc.alarmInterval")),
        "rules": F.coalesce(F.when(_is_array(F.col("doc.alarmConfigs")),
                                   _rules(F.col("doc.alarmConfigs"), "startTime", "endTime")),
                            F.array().cast(RULE_TYPE)),
        "has_rule_list": _is_array(F.col("doc.alarmConfigs")),
        "dynamic_is_bool": F.coalesce(raw_dyn.isin("true", "false") & dyn["dynamic"].isNotNull(), F.lit(False)),
    }
    return _relevant(changes, ["legacy"], F.lit(True), fields)


def last_event(events: DataFrame) -> DataFrame:
    """Each node's last relevant event by ``change_id``, removes included (``is_set`` false).

    ``max_by`` aggregates partially before the shuffle, so each node's history
    is reduced map-side.  Events without a node belong to none.
    """
    events = events.filter(F.col("node").isNotNull())
    value_cols = [c for c in events.columns if c not in ("node",)]
    last = events.groupBy("node").agg(F.max_by(F.struct(*value_cols), F.col("change_id")).alias("last"))
    return last.select("node", "last.*")


def current(events: DataFrame) -> DataFrame:
    """The value per node after its last relevant event; removed nodes give no row."""
    return last_event(events).filter(F.col("is_set")).drop("is_set")


def validity(events: DataFrame) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of every relevant event; ``valid_to`` null is open.

    Intervals of removes are kept (with ``is_set`` false) so that an as-of
    join finds no configuration while a node is removed.
    """
    w = Window.partitionBy("node").orderBy("change_id")
    return (events.withColumn("valid_from", F.col("changed_ms"))
            .withColumn("valid_to", F.lead("changed_ms").over(w)))


def attach_asof(df: DataFrame, intervals: DataFrame, key: str, at: str, fields: list[str],
                prefix: str = "", change_id_as: str | None = "config_change_id",
                max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Left as-of join: each row of ``df`` gets ``fields`` of the interval in force at ``df[at]``.

    The interval side is small and broadcast when its row count is within
    ``max_broadcast_rows``; beyond that the planner picks a shuffled join and
    adaptive execution splits skewed keys.
    """
    iv = intervals.filter(F.col("is_set")).select(
        F.col("node").alias("_iv_node"), F.col("valid_from").alias("_iv_from"), F.col("valid_to").alias("_iv_to"),
        *([F.col("change_id").alias(change_id_as)] if change_id_as else []),
        *[F.col(f).alias(prefix + f) for f in fields])
    iv = small_side(iv, max_broadcast_rows)
    cond = ((F.col(key) == F.col("_iv_node")) & (F.col("_iv_from") <= F.col(at))
            & (F.col("_iv_to").isNull() | (F.col(at) < F.col("_iv_to"))))
    return df.join(iv, cond, "left").drop("_iv_node", "_iv_from", "_iv_to")


# ---------------------------------------------------------------- device status

STATUS_DOMAINS = ("bridge", "water", "gas", "heat", "drain")


def status_entries(changes: DataFrame, exclude_section: str | None = None,
                   domains: tuple[str, ...] | None = STATUS_DOMAINS) -> DataFrame:
    """One row per (sensor, status event): the code that event gives the sensor.

    A status event is an add or update whose document has a ``status`` array.
    By default a document that also carries its own domain's section is a
    configuration document, not a status event; ``exclude_section`` instead
    names one section that disqualifies a document whatever its domain.
    Within one event a later array position wins.
    """
    base = changes.filter(F.col("op").isin("added", "updated"))
    if domains is not None:
        base = base.filter(F.col("domain").isin(*domains))
    parsed = parse_documents(base)
    if exclude_section is None:
        own = F.lit(False)
        for dom, sec in DOMAIN_SECTION.items():
            own = F.when(F.col("domain") == dom, F.col(f"doc.{sec}").isNotNull()).otherwise(own)
    else:
        own = F.col(f"doc.{exclude_section}").isNotNull()
    arr = F.from_json(F.col("doc.status"), "array<map<string,string>>")
    events = (parsed.filter(F.col("parsed") & _is_array(F.col("doc.status")) & ~own)
              .select("change_id", "changed_ms", F.posexplode(arr).alias("apos", "m"))
              .select("change_id", "changed_ms", "apos", F.explode("m").alias("sensor_id", "status")))
    return (events.groupBy("sensor_id", "change_id")
            .agg(F.first("changed_ms").alias("changed_ms"),
                 F.max_by("status", "apos").alias("status")))


def device_status(changes: DataFrame) -> DataFrame:
    """Current status code per sensor: the latest status event naming it wins."""
    e = status_entries(changes)
    return (e.groupBy("sensor_id")
            .agg(F.max_by(F.struct("status", "change_id"), F.col("change_id")).alias("s"))
            .select("sensor_id", "s.status", "s.change_id"))


def status_validity(entries: DataFrame) -> DataFrame:
    """Validity intervals of status codes per sensor, shaped for ``attach_asof``."""
    w = Window.partitionBy("node").orderBy("change_id")
    return (entries.select(F.col("sensor_id").alias("node"), "change_id", "changed_ms", "status",
                           F.lit(True).alias("is_set"))
            .withColumn("valid_from", F.col("changed_ms"))
            .withColumn("valid_to", F.lead("changed_ms").over(w)))


def attach_status(df: DataFrame, changes: DataFrame, exclude_section: str | None = None,
                  domains: tuple[str, ...] | None = STATUS_DOMAINS, at: str = "ingest_ms") -> DataFrame:
    """Adds ``status``: the sensor's code in force at ``df[at]``, null when none."""
    iv = status_validity(status_entries(changes, exclude_section, domains))
    return attach_asof(df, iv, "sensor_id", at, ["status"], change_id_as=None)
