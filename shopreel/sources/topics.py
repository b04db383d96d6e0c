"""The topic log: decoding payloads, archiving, landing and drift checks.

A topic log has Kafka's columns (topic, partition, offset, timestamp, timestampType, key,
value). The same functions work on a batch read of a landed log and on a streaming source
(Kafka, or a file stream with the same columns).
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from shopreel.functions.json import is_json_object, payload_text, record_id
from shopreel.sources.schemas import PAYLOAD_DDL, payload_schema, text_schema
from shopreel.sources.tables import FEED_IDS, TOPIC_TABLES, landed_paths, table_path

LOG_SCHEMA_DDL = ("topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
                  "key binary, value binary")


def read_log_stream(spark: SparkSession, data_dir: str, table: str = "topic_messages",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed topic log (Parquet files or folders ``<table>*.parquet`` with Kafka's columns) from a data folder."""
    r = spark.readStream.schema(LOG_SCHEMA_DDL)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landed_paths(data_dir, table))


def read_kafka_stream(spark: SparkSession, bootstrap: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """Stream topics from Kafka (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting).load())


def add_ingest_metadata(log: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Transport columns of a message: key as text, broker time, partition, offset and ingestion time."""
    return log.withColumns({
        "message_key": F.col("key").cast("string"),
        "kafka_timestamp": F.col("timestamp"),
        "ingestion_timestamp": ingested_at if ingested_at is not None else F.current_timestamp(),
    })


def decode_topic(log: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic decoded with its fixed schema, plus transport metadata.

    A missing key, JSON null or wrong-typed value gives NULL; extra keys are dropped; a value
    that is not a JSON object keeps the row with every payload column NULL.
    """
    schema = payload_schema(topic)
    m = add_ingest_metadata(log.where(F.col("topic") == topic))
    m = m.withColumn("_text", F.when(is_json_object("value"), F.col("value").cast("string")))
    m = m.withColumns({"_data": F.from_json("_text", schema), "_json": F.try_parse_json("_text")})

    def field(f: StructField) -> Column:
        if not isinstance(f.dataType, StringType):
            return F.col(f"_data.{f.name}")
        # Reading a number or flag as text succeeds, but it is not a text value.
        is_text = F.schema_of_variant(F.try_variant_get("_json", f"$['{f.name}']", "variant")) == "STRING"
        return F.when(is_text, F.col(f"_data.{f.name}"))

    return m.select(*[field(f).alias(f.name) for f in schema.fields],
                    "message_key", "kafka_timestamp", "partition", "offset", "ingestion_timestamp")


def message_id() -> Column:
    """The record id of a message of any topic, as :func:`decode_topic` reads it: NULL unless it is a text value."""
    message = F.try_parse_json(F.when(is_json_object("value"), F.col("value").cast("string")))
    ids = []
    for topic, table in TOPIC_TABLES.items():
        path = f"$['{FEED_IDS[table]}']"
        is_text = F.schema_of_variant(F.try_variant_get(message, path, "variant")) == "STRING"
        ids.append(F.when((F.col("topic") == topic) & is_text, F.try_variant_get(message, path, "string")))
    return F.coalesce(*ids)


def archive_rows(log: DataFrame) -> DataFrame:
    """Every message whole: topic, partition, offset, arrival date, record id, payload text, bytes."""
    return log.select("topic", "partition", "offset", F.to_date("timestamp").alias("arrival_date"),
                      record_id("value").alias("record_id"), payload_text("value").alias("payload"),
                      F.octet_length("value").cast("int").alias("bytes"))


def landing_rows(log: DataFrame) -> DataFrame:
    """Messages with their landing folder parts (UTC year, month, day of the log time) and payload text."""
    return log.select("topic", "partition", "offset", F.year("timestamp").alias("year"),
                      F.month("timestamp").alias("month"), F.dayofmonth("timestamp").alias("day"),
                      payload_text("value").alias("payload"))


# --------------------------------------------------------------------------- variant payloads
def _whole_number(text: Column) -> Column:
    d = text.try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.cast("int"))


def conform_bookings(log: DataFrame) -> DataFrame:
    """Variant cinema payloads mapped onto the booking bronze columns.

    ``movie_title`` fills ``anime_title``; ``booking_date`` + ``show_time`` fill
    ``screening_time``; numbers sent as text are read as decimal text.
    """
    m = log.where((F.col("topic") == "cinema-sales") & is_json_object("value"))
    s = F.col("value").cast("string")
    m = m.where(F.array_contains(F.json_object_keys(s), "booking_id"))
    fields = ["booking_id", "customer_id", "anime_title", "movie_title", "screening_time", "booking_date", "show_time",
              "ticket_type", "seats_booked", "ticket_price", "concession_amount", "theater_id", "payment_method"]
    j = F.from_json(s, ", ".join(f"{f} string" for f in fields))
    m = m.select("partition", "offset", j.alias("j"))
    built = F.when(F.col("j.booking_date").isNotNull() & F.col("j.show_time").isNotNull(),
                   F.concat(F.col("j.booking_date"), F.lit("T"), F.col("j.show_time"), F.lit(":00")))
    return m.select(
        "partition", "offset", F.col("j.booking_id").alias("booking_id"), F.col("j.customer_id").alias("customer_id"),
        F.coalesce("j.anime_title", "j.movie_title").alias("anime_title"),
        F.coalesce(F.col("j.screening_time"), built).alias("screening_time"),
        F.col("j.ticket_type").alias("ticket_type"), _whole_number(F.col("j.seats_booked")).alias("seats_booked"),
        F.col("j.ticket_price").try_cast("decimal(38,10)").cast("double").alias("ticket_price"),
        F.col("j.concession_amount").try_cast("decimal(38,10)").cast("double").alias("concession_amount"),
        F.col("j.theater_id").alias("theater_id"), F.col("j.payment_method").alias("payment_method"))


# --------------------------------------------------------------------------- drift
def drift_report(log: DataFrame) -> DataFrame:
    """Per topic and field: messages with unexpected, missing or uncastable fields; '*' counts undecodable ones.

    A field is uncastable when the text read succeeds but the typed read of the same field
    fails (text in a number field, a fraction in an integer field, a non-boolean flag).
    """
    parts = []
    for topic in PAYLOAD_DDL:
        typed, texts = payload_schema(topic), text_schema(topic)
        expected = [f.name for f in typed.fields]
        m = log.where(F.col("topic") == topic)
        ok = is_json_object("value")
        s = F.col("value").cast("string")
        keys = F.json_object_keys(s)
        t, x = F.from_json(s, typed), F.from_json(s, texts)
        m = m.select(ok.alias("ok"), F.when(ok, keys).alias("keys"), F.when(ok, t).alias("t"), F.when(ok, x).alias("x"))
        exp_arr = F.array(*[F.lit(e) for e in expected])
        per_field = [F.struct(F.lit(f).alias("field"), F.lit(0).alias("u"),
                              (~F.array_contains("keys", f)).cast("int").alias("m"),
                              (F.col(f"x.{f}").isNotNull() & F.col(f"t.{f}").isNull()).cast("int").alias("c"))
                     for f in expected]
        extra = F.transform(F.array_except("keys", exp_arr),
                            lambda k: F.struct(k.alias("field"), F.lit(1).alias("u"), F.lit(0).alias("m"), F.lit(0).alias("c")))
        rows = F.when(F.col("ok"), F.concat(F.array(*per_field), extra)).otherwise(
            F.array(F.struct(F.lit("*").alias("field"), F.lit(1).alias("u"), F.lit(0).alias("m"), F.lit(0).alias("c"))))
        e = m.select(F.explode(rows).alias("r")).select("r.*")
        g = e.groupBy("field").agg(F.sum("u").cast("long").alias("unexpected"), F.sum("m").cast("long").alias("missing"),
                                   F.sum("c").cast("long").alias("uncastable"))
        parts.append(g.select(F.lit(topic).alias("topic"), "*"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.where((F.col("unexpected") + F.col("missing") + F.col("uncastable")) > 0)


def read_log(spark: SparkSession, data_dir: str, table: str = "topic_messages") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))
