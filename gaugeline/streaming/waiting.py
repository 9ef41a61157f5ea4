"""Streams whose rows wait for something later: a configuration change, or the end of a spike hold.

What waits is an ordinary table with one version for each micro-batch, joined
by the next batch, and not hidden operator state.  A batch that runs again
after a failure starts from the version before its own.  When the input ends,
the rows still waiting are returned as they stand but stay in the table, so a
later run goes on with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.columns import first_value
from gaugeline.operators import config as cfg
from gaugeline.operators import sequential as seq
from gaugeline.plans.bridge import BRIDGE_PREFIX
from gaugeline.plans.configuration import BRIDGE_FIELDS
from gaugeline.plans.readings import KEY
from gaugeline.session import work_dir
from gaugeline.sources.packets import ENTRY_TYPE, read_table, unpack
from gaugeline.streaming.tables import (CONFIG_SCHEMA, BatchTable, VersionedTable, packet_stream, read_stream, run_available,
                                        without_replays)

COORDINATE_SCHEMA = "sensor_id string, topic string, kafka_partition int, kafka_offset bigint"

# ------------------------------------------------------------------ live configuration

WAITING_SCHEMA = f"{COORDINATE_SCHEMA}, ingest_ms bigint, time bigint, entries {ENTRY_TYPE}"
EVENT_SCHEMA = ("node string, change_id bigint, changed_ms bigint, is_set boolean, "
                + ", ".join(f"{name} double" for name in BRIDGE_FIELDS))
CONFIGURED_COLUMNS = [*KEY, "pos", "ingest_ms", "time", "config_change_id", *BRIDGE_FIELDS]


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _configured(packets: DataFrame, events: DataFrame) -> DataFrame:
    """Readings of packets with the configuration in force when their packet was read."""
    p = cfg.attach_asof(packets, cfg.validity(events), "sensor_id", "ingest_ms", BRIDGE_FIELDS)
    return unpack(p, [*KEY, "ingest_ms", "config_change_id", *BRIDGE_FIELDS]).select(*CONFIGURED_COLUMNS)


def live_config(packets: DataFrame, changes: DataFrame, work: str, delay_ms: int = 60_000) -> DataFrame:
    """Join a stream of distinct bridge packets to the configuration that its own stream of changes brings.

    A change may come up to ``delay_ms`` of arrival time after packets that it
    applies to, so packets wait until one that much younger has arrived, and
    each reading is emitted once, with its final configuration.  The
    configuration table keeps only events that packets still to come can need;
    packets are expected in arrival order, changes in the order they were logged.
    """
    spark = packets.sparkSession
    emitted = BatchTable(spark, f"{work}/readings")
    waiting = VersionedTable(spark, f"{work}/waiting", WAITING_SCHEMA)
    history = VersionedTable(spark, f"{work}/configuration", EVENT_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        logged = cfg.bridge_events(batch.where("change is not null").select("change.*")).where("node is not null")
        events = history.latest(before=batch_id).unionByName(logged.select(*_names(EVENT_SCHEMA)))
        every = waiting.latest(before=batch_id).unionByName(batch.where("packet is not null").select("packet.*"))
        # The youngest packet always waits, so it is found again in the next batch.
        youngest = every.agg(F.max("ingest_ms")).first()[0]
        settled = (youngest or 0) - delay_ms
        emitted.write(_configured(every.where(F.col("ingest_ms") < settled), events), batch_id)
        waiting.write(every.where(F.col("ingest_ms") >= settled), batch_id)
        needed = cfg.validity(events).where(F.col("valid_to").isNull() | (F.col("valid_to") > settled))
        history.write(needed.select(*_names(EVENT_SCHEMA)), batch_id)
        batch.unpersist()

    one = lambda rows, name: rows.select(F.struct("*").alias(name))
    both = one(packets.select(*_names(WAITING_SCHEMA.split(", entries")[0]), "entries"), "packet").unionByName(
        one(changes, "change"), allowMissingColumns=True)
    run_available(both, sink, f"{work}/checkpoint")
    return emitted.read().select(*CONFIGURED_COLUMNS).unionByName(_configured(waiting.latest(), history.latest()))


def stream_live_config(spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None,
                       delay_ms: int = 60_000) -> DataFrame:
    """Bridge readings with the configuration in force when they were read, changes arriving as a stream of their own."""
    packets = without_replays(packet_stream(spark, data_dir, max_files_per_trigger, BRIDGE_PREFIX))
    changes = read_stream(spark, data_dir, "config_changes", CONFIG_SCHEMA, max_files_per_trigger)
    return live_config(packets, changes, work or work_dir(spark, "stream-live-config"), delay_ms)


# ------------------------------------------------------------------ holds with a timeout

OPEN_SCHEMA = seq.RELEASE_SCHEMA.split(", value float")[0]
RELEASED_COLUMNS = [*KEY, "pos", "time", "value", "outcome"]


def hold_release(packets: DataFrame, changes: DataFrame, work: str, timeout_ms: int = 60_000, hold_ms: int = seq.HOLD_MS) -> DataFrame:
    """Despike a stream of distinct bridge packets so that no reading is lost and no hold stays open for long.

    Readings of open holds wait in a table and are walked again, from the one
    that opened the hold, with the sensor's next readings.  A hold expires once
    any sensor's packet has arrived ``timeout_ms`` after it was opened.
    """
    spark = packets.sparkSession
    emitted, waiting = BatchTable(spark, f"{work}/readings"), VersionedTable(spark, f"{work}/open", OPEN_SCHEMA)
    intervals = cfg.validity(cfg.bridge_events(changes))

    def sink(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("ingest_ms")).first()[0] or 0
        p = cfg.attach_asof(batch.where("data_type = 'PV'"), intervals, "sensor_id", "ingest_ms", ["burr_min", "burr_max"])
        r = unpack(p, [*KEY, "ingest_ms", "burr_min", "burr_max"]).where(F.size("values") > 0)
        r = r.withColumns({"v": first_value(), "channels": seq.further_channels()})
        every = waiting.latest(before=batch_id).select(*seq.HOLD_INPUT).unionByName(r.select(*seq.HOLD_INPUT))
        walked = seq.released_holds(every, now, timeout_ms, hold_ms).persist()
        emitted.write(walked.where("outcome != 'open'").select(*RELEASED_COLUMNS, "channels"), batch_id)
        waiting.write(walked.where("outcome = 'open'").select(*_names(OPEN_SCHEMA)), batch_id)
        walked.unpersist()

    run_available(packets, sink, f"{work}/checkpoint")
    still_open = waiting.latest().withColumns({"value": F.col("v"), "outcome": F.lit("expired")})
    return emitted.read().select(*RELEASED_COLUMNS).unionByName(still_open.select(*RELEASED_COLUMNS))


def stream_hold_release(spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None,
                        timeout_ms: int = 60_000) -> DataFrame:
    """Every bridge PV reading once, despiked, with what became of it; open holds are released after a timeout."""
    packets = without_replays(packet_stream(spark, data_dir, max_files_per_trigger, BRIDGE_PREFIX))
    return hold_release(packets, read_table(spark, data_dir, "config_changes"), work or work_dir(spark, "stream-hold-release"), timeout_ms)
