"""The streamed silver tables equal batch builds over the same messages, however they arrive."""
import glob
import os
import shutil
import threading
import time
from collections import Counter

from pyspark.sql import functions as F

from shopreel.functions.json import is_json_object
from shopreel.operators.dedupe import latest_copy
from shopreel.sources.tables import FEED_IDS, TOPIC_TABLES
from shopreel.sources.topics import LOG_SCHEMA_DDL, archive_rows, decode_topic, read_log_stream
from shopreel.streaming.ingest import run_stream
from shopreel.streaming.silver import FEEDS, topics_to_silver_stream


def land(messages, folder, name):
    """One file of the log, as a landing job would leave it."""
    messages.coalesce(1).write.parquet(f"{folder}/_{name}")
    shutil.copy(glob.glob(f"{folder}/_{name}/*.parquet")[0], f"{folder}/topic_messages-{name}.parquet")


def as_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_batches_and_restarts_give_the_batch_result(spark, sf0001, scratch_dir):
    log = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    # Made up for the test: later copies that are invalid, and one that was sent first but comes last.
    sales = log.where("topic = 'pos-transactions' AND CAST(value AS STRING) LIKE '%\"quantity\"%'").limit(6).cache()
    invalid = sales.withColumn("value", F.expr("CAST(regexp_replace(CAST(value AS STRING), '\"quantity\": *[^,}]+', '\"quantity\": -1') AS BINARY)"))
    later = invalid.withColumn("timestamp", F.expr("timestamp + INTERVAL 3 DAYS")).withColumn("offset", F.col("offset") + 1_000_000)
    earlier = invalid.withColumn("timestamp", F.expr("timestamp - INTERVAL 3 DAYS")).withColumn("offset", F.col("offset") + 2_000_000)
    parts = [log.where("offset % 2 = 1"), log.where("offset % 2 = 0").unionByName(later.limit(3)), earlier]
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    os.makedirs(landing)
    spark.read.parquet(f"{sf0001}/text_lexicon.parquet").write.parquet(f"{landing}/text_lexicon.parquet")
    for i, part in enumerate(parts):
        land(part, landing, i)
        fates = topics_to_silver_stream(spark, landing, out_root=out)
    everything = spark.read.parquet(*glob.glob(f"{landing}/topic_messages-*.parquet"))
    assert fates.count() == everything.count()
    found = {(r.topic, r.partition, r.offset): (r.record_id, r.fate) for r in fates.collect()}
    lexicon, names = spark.read.parquet(f"{landing}/text_lexicon.parquet"), {"quarantine": "quarantined"}
    for topic, feed in FEEDS.items():
        key = FEED_IDS[TOPIC_TABLES[topic]]
        bronze = decode_topic(everything, topic).withColumn("ingestion_timestamp", F.col("kafka_timestamp"))
        routed = feed.route(latest_copy(bronze.where(F.col(key) != ""), [key]), superseded=None)
        built = feed.project(routed, lexicon, "2025-07-03 00:00:00")
        assert as_rows(spark.read.schema(built.schema).parquet(f"{out}/silver/{feed.table}").select(*built.columns)) == as_rows(built)
        latest = {(r.partition, r.offset): names.get(r.route, r.route) for r in routed.collect()}
        for r in bronze.collect():
            fate = latest.get((r.partition, r.offset), "superseded") if r[key] else "dead_letter"
            assert found[topic, r.partition, r.offset] == (r[key], fate)
    counts = Counter(fate for _, fate in found.values())
    assert all(counts[f] for f in ("silver", "superseded", "dead_letter", "rejected"))
    assert spark.read.parquet(f"{out}/dead_letters").count() == counts["dead_letter"]


def test_stream_stops_when_idle(spark, scratch_dir):
    message = spark.createDataFrame([("cinema-sales", 0, 1, None, 0, None, bytearray(b"{}"))], LOG_SCHEMA_DDL)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    land(message, landing, 0)
    late = threading.Timer(2.0, land, (message, landing, 1))
    late.start()
    rows = archive_rows(read_log_stream(spark, landing))
    begun = time.monotonic()
    run_stream(rows.writeStream.format("parquet").option("path", f"{scratch_dir}/out").option("checkpointLocation", f"{scratch_dir}/cp"), idle_seconds=6)
    assert 8 <= time.monotonic() - begun < 60
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 2


def test_text_after_an_object_is_no_json(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1}]', '{"a":1}] x', '{"a":1}}', '{"a":1}, {}', '{"a":1} x', '[1]', '{"a":1}}]', '']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.ok for r in df.select("i", is_json_object("t").alias("ok")).orderBy("i").collect()] == [True, True] + [False] * 8
