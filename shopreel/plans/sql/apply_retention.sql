SELECT transaction_id, customer_id, quantity, unit_price, timestamp, "partition", "offset",
  timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
FROM pos_bronze WHERE CAST(timezone('UTC', ingestion_timestamp) AS DATE) >= DATE '2023-07-03'
