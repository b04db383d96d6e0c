SELECT transaction_id, customer_id, product_id, product_name, quantity, unit_price, timestamp, channel, event_type,
  store_location, message_key, timezone('UTC', kafka_timestamp) AS kafka_timestamp, "partition", "offset",
  timezone('UTC', ingestion_timestamp) AS ingestion_timestamp FROM pos_bronze
