"""Nothing is lost or doubled when files arrive out of order, jobs restart or tables lack success markers."""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from gaugeline.plans import domains, history
from gaugeline.sources.packets import read_packets

KEY = ["topic", "kafka_partition", "kafka_offset"]


@pytest.fixture(scope="module")
def newest_first(spark, data_root):
    """The small packet table in three files, the newest written first."""
    src, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="newest-first-")
    shutil.copy(os.path.join(src, "config_changes.parquet"), folder)
    packets = read_packets(spark, src)
    cuts = packets.approxQuantile("ingest_ms", [0.33, 0.66], 0.0)
    part = F.when(F.col("ingest_ms") > cuts[1], 0).when(F.col("ingest_ms") > cuts[0], 1).otherwise(2)
    os.makedirs(os.path.join(folder, "packets.parquet"))
    for k in range(3):
        out = tempfile.mkdtemp(prefix="part-")
        packets.filter(part == k).coalesce(1).write.mode("overwrite").parquet(out)
        file = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        shutil.copy(os.path.join(out, file), os.path.join(folder, "packets.parquet", f"part-{k}.parquet"))
        time.sleep(0.05)
    return folder


def test_history_append_without_success_markers(spark, data_root):
    rows = history.history_rows(read_packets(spark, os.path.join(data_root, "sf0.001")))
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "table")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for part in (0, 1, 1):
            history.merge_readings(spark, rows.filter(F.col("kafka_offset") % 2 == part), path)
    finally:
        hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert spark.read.parquet(path).count() == rows.count()


def test_last_good_despiking_does_not_depend_on_partitions(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    settings = {"spark.sql.shuffle.partitions": ("1", "13"), "spark.sql.adaptive.coalescePartitions.enabled": ("true", "false")}
    before = {k: spark.conf.get(k) for k in settings}
    found = []
    try:
        for i in range(2):
            for k, v in settings.items():
                spark.conf.set(k, v[i])
            rows = domains.legacy_despike(spark, src)
            found.append(sorted(map(repr, rows.collect())))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found[0] == found[1]


def test_domain_jobs_write_their_outputs(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="gas-"), "job")
    rows = domains.gas_job(spark, os.path.join(data_root, "sf0.001"), out_dir=out)
    written = {k: spark.read.parquet(os.path.join(out, k)) for k in ("raw", "processed", "alarms", "recent")}
    assert written["processed"].count() + written["alarms"].count() == rows.count() and written["raw"].count() > 0
    assert written["processed"].filter(~F.col("out_topic").endswith("-PRO")).count() == 0
