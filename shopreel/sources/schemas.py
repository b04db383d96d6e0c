"""Declared payload schemas of the four feeds, as landed in bronze (DDL strings)."""
from __future__ import annotations

from pyspark.sql.types import StructType

# Payload columns of each feed's bronze table, in bronze column order.
PAYLOAD_DDL = {
    "pos-transactions": (
        "transaction_id string, customer_id string, product_id string, product_name string, quantity int, "
        "unit_price double, timestamp string, channel string, event_type string, store_location string"),
    "cinema-sales": (
        "booking_id string, customer_id string, anime_title string, screening_time string, ticket_type string, "
        "seats_booked int, ticket_price double, concession_amount double, theater_id string, payment_method string"),
    "inventory-updates": (
        "update_id string, product_id string, product_name string, supplier_id string, quantity_received int, "
        "unit_cost double, shipment_date string, expected_delivery string, warehouse_location string, "
        "quality_status string, expiry_date string"),
    "customer-reviews": (
        "review_id string, customer_id string, product_id string, anime_title string, rating int, "
        "review_text string, review_date string, verified_purchase boolean, helpful_votes int"),
}

TRANSPORT_COLUMNS = ["message_key", "kafka_timestamp", "partition", "offset", "ingestion_timestamp"]
TRANSPORT_DDL = "message_key string, kafka_timestamp timestamp, partition int, offset bigint, ingestion_timestamp timestamp"


def payload_schema(topic: str) -> StructType:
    """The fixed payload schema of a topic; an unknown topic is an error, not an empty schema."""
    if topic not in PAYLOAD_DDL:
        raise ValueError(f"unknown topic {topic!r}; expected one of {sorted(PAYLOAD_DDL)}")
    return StructType.fromDDL(PAYLOAD_DDL[topic])


def bronze_schema(topic: str) -> StructType:
    """The columns of a topic's bronze table: its payload, then how each message was carried."""
    payload_schema(topic)
    return StructType.fromDDL(f"{PAYLOAD_DDL[topic]}, {TRANSPORT_DDL}")


def text_schema(topic: str) -> StructType:
    """The same fields, all read as text (numbers keep their JSON spelling)."""
    return StructType.fromDDL(", ".join(f"{f.name} string" for f in payload_schema(topic).fields))
