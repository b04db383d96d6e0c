"""All topics of the message log into the silver tables, as one restartable job.

Three checkpointed queries read the log. One writes a row per message with its record id and the route that
it takes if it is the latest copy of that id, and one keeps messages without an id whole. The third keeps the latest copy of every id in Spark's state
store, which hands over the ids that a batch touches; their silver rows then replace the stored ones. So a
later copy takes an earlier one out of silver even if it is itself invalid, and an earlier copy that comes
later changes nothing. Repeating a batch after a failure writes the same rows again.
"""
from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.times import date_key
from shopreel.plans import silver
from shopreel.session import run_folder, stored
from shopreel.sources.tables import FEED_IDS, TOPIC_TABLES, read_table
from shopreel.sources.topics import archive_rows, decode_topic, message_id, read_log_stream
from shopreel.sources.upkeep import upsert_days
from shopreel.streaming.ingest import DEFAULT_RUN_SECONDS, DEFAULT_TRIGGER, wait_for

MESSAGE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, record_id string, route string"


@dataclass(frozen=True)
class Feed:
    """How one topic's rows are routed and projected into its silver table."""
    table: str
    route: Callable[..., DataFrame]
    project: Callable[[DataFrame, DataFrame, str], DataFrame]


FEEDS = {
    "pos-transactions": Feed("transactions", silver.route_sales, lambda routed, _, as_of: silver.project_transactions(routed, as_of)),
    "cinema-sales": Feed("screenings", silver.route_bookings, lambda routed, _, as_of: silver.project_screenings(routed, as_of)),
    "inventory-updates": Feed("inventory", silver.route_deliveries, lambda routed, _, as_of: silver.project_inventory(routed, as_of)),
    "customer-reviews": Feed("reviews", silver.route_reviews, silver.project_reviews),
}


def route_messages(log: DataFrame, topic: str) -> DataFrame:
    """One topic's messages decoded and routed, each as if it were the latest copy of its id."""
    bronze = decode_topic(log, topic).withColumn("ingestion_timestamp", F.col("kafka_timestamp"))
    return FEEDS[topic].route(bronze, superseded=None)


def messages_with_routes(log: DataFrame) -> DataFrame:
    parts = [route_messages(log, topic).select(
        F.lit(topic).alias("topic"), "partition", "offset", F.col("kafka_timestamp").alias("timestamp"),
        F.col(FEED_IDS[TOPIC_TABLES[topic]]).alias("record_id"), "route") for topic in FEEDS]
    routed = parts[0]
    for part in parts[1:]:
        routed = routed.unionByName(part)
    return routed


def _has_id(record_id: str = "record_id") -> Column:
    return F.coalesce(F.col(record_id) != "", F.lit(False))


def latest_messages(log: DataFrame) -> DataFrame:
    """The latest copy of every record id; on a stream, those of the ids that a batch touches."""
    keyed = log.withColumn("record_id", message_id()).where(_has_id())
    message = F.struct("timestamp", "partition", "offset", "timestampType", "key", "value")
    return (keyed.groupBy("topic", "record_id").agg(F.max_by(message, F.struct("timestamp", "partition", "offset")).alias("m"))
            .select("topic", "record_id", "m.*"))


def store_latest(latest: DataFrame, root: str, lexicon: DataFrame, as_of: str) -> None:
    """Bring the silver table of each topic, and the table of rows set aside, up to date with the latest copies."""
    latest = stored(latest, "latest-messages")  # computed once: the plan updates the state store
    topics = {r.topic for r in latest.select("topic").distinct().collect()}
    for topic, feed in FEEDS.items():
        if topic in topics:
            key = FEED_IDS[TOPIC_TABLES[topic]]
            ids = latest.where(F.col("topic") == topic).select(F.col("record_id").alias(key))
            routed = stored(route_messages(latest, topic), "routed-messages")
            upsert_days(f"{root}/silver/{feed.table}", stored(feed.project(routed, lexicon, as_of), "new-silver"), ids, key, {})
            upsert_days(f"{root}/set_aside/{feed.table}", stored(rows_set_aside(routed), "new-set-aside"), ids, key, {}, "arrival_key")


def rows_set_aside(routed: DataFrame) -> DataFrame:
    """Quarantined, rejected and filtered rows, by ``route``, with the day of their arrival."""
    return routed.where("route != 'silver'").drop("_is_latest", "delay_us").withColumn("arrival_key", date_key("ingestion_timestamp"))


def stream_to_silver(log: DataFrame, lexicon: DataFrame, root: str, as_of: str = DEFAULT_AS_OF, available_now: bool = False,
                     run_seconds: float | None = DEFAULT_RUN_SECONDS, idle_seconds: float | None = None, trigger: str = DEFAULT_TRIGGER) -> None:
    """Run the job over any stream with the log's columns, such as one from Kafka.

    Writes ``silver/<table>`` by day, ``set_aside/<table>`` (quarantined, rejected and filtered rows) by day of
    arrival, ``dead_letters`` and ``messages`` under ``root``. It ends after ``run_seconds``, or once no message came for ``idle_seconds``; with ``available_now``, once all present
    messages are read. The next run goes on where it ended.
    """
    nothing = log.sparkSession.createDataFrame([], log.schema)
    for topic, feed in FEEDS.items():
        routed = route_messages(nothing, topic)
        for rows, day, path in ((feed.project(routed, lexicon, as_of), "date_key", "silver"), (rows_set_aside(routed), "arrival_key", "set_aside")):
            rows.write.mode("ignore").partitionBy(day).parquet(f"{root}/{path}/{feed.table}")  # only where the table is new
    schedule = {"availableNow": True} if available_now else {"processingTime": trigger}
    lost = archive_rows(log.where(~F.coalesce(message_id() != "", F.lit(False))))
    appends = [rows.writeStream.format("parquet").option("path", f"{root}/{name}").option("checkpointLocation", f"{root}/_checkpoints/{name}")
               .trigger(**schedule) for name, rows in (("messages", messages_with_routes(log)), ("dead_letters", lost))]
    upserts = (latest_messages(log).writeStream.outputMode("update").foreachBatch(lambda batch, _: store_latest(batch, root, lexicon, as_of))
               .option("checkpointLocation", f"{root}/_checkpoints/latest").trigger(**schedule))
    started, queries = time.monotonic(), [writer.start() for writer in (*appends, upserts)]
    try:
        for query in queries:
            if available_now:
                query.awaitTermination()
            else:
                left = None if run_seconds is None else max(run_seconds - (time.monotonic() - started), 0)
                wait_for(query, left, idle_seconds)
    finally:
        for query in queries:
            query.stop()


def message_fates(messages: DataFrame) -> DataFrame:
    """What became of every message, the latest copy of each id taking the route that it was given."""
    arrival = F.struct("timestamp", "partition", "offset")
    known = messages.where(_has_id())
    latest = known.groupBy("topic", "record_id").agg(F.max(arrival).alias("_latest"))
    fates = known.join(latest, ["topic", "record_id"]).withColumn(
        "fate", F.when(arrival != F.col("_latest"), "superseded").when(F.col("route") == "quarantine", "quarantined").otherwise(F.col("route")))
    lost = messages.where(~_has_id()).withColumn("fate", F.lit("dead_letter"))
    columns = ["topic", "partition", "offset", "record_id", "fate"]
    return fates.select(*columns).unionByName(lost.select(*columns))


def topics_to_silver_stream(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_root: str | None = None,
                            available_now: bool = True, run_seconds: float | None = DEFAULT_RUN_SECONDS,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed message log into the four silver tables and return the fate of every message.

    A fate is 'dead_letter' (no record id), 'superseded', 'filtered', 'quarantined', 'rejected' or 'silver'.
    """
    root = out_root or run_folder(spark, "topics_to_silver")
    stream_to_silver(read_log_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger), read_table(spark, data_dir, "text_lexicon"),
                     root, as_of, available_now, run_seconds)
    return message_fates(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/messages"))
