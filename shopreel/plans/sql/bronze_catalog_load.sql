WITH landed AS (
  SELECT 'pos_transactions' AS table_name, ingestion_timestamp FROM pos_bronze
  UNION ALL SELECT 'cinema_sales', ingestion_timestamp FROM booking_bronze
  UNION ALL SELECT 'inventory_updates', ingestion_timestamp FROM delivery_bronze
  UNION ALL SELECT 'customer_reviews', ingestion_timestamp FROM review_bronze),
batches AS (SELECT table_name, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS batch_date, count(*) AS rows_appended FROM landed GROUP BY 1, 2)
SELECT *, CAST(sum(rows_appended) OVER (PARTITION BY table_name ORDER BY batch_date) AS BIGINT) AS rows_total FROM batches
