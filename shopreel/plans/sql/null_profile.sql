WITH t AS (SELECT * FROM pos_bronze)
SELECT * FROM (SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE "transaction_id" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "transaction_id" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "customer_id" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'product_id' AS column_name, count(*) FILTER (WHERE "product_id" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "product_id" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'product_name' AS column_name, count(*) FILTER (WHERE "product_name" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "product_name" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'quantity' AS column_name, count(*) FILTER (WHERE "quantity" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "quantity" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'unit_price' AS column_name, count(*) FILTER (WHERE "unit_price" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "unit_price" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "timestamp" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'channel' AS column_name, count(*) FILTER (WHERE "channel" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "channel" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'event_type' AS column_name, count(*) FILTER (WHERE "event_type" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "event_type" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'store_location' AS column_name, count(*) FILTER (WHERE "store_location" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "store_location" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'message_key' AS column_name, count(*) FILTER (WHERE "message_key" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "message_key" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'kafka_timestamp' AS column_name, count(*) FILTER (WHERE "kafka_timestamp" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "kafka_timestamp" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'partition' AS column_name, count(*) FILTER (WHERE "partition" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "partition" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'offset' AS column_name, count(*) FILTER (WHERE "offset" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "offset" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t UNION ALL SELECT 'ingestion_timestamp' AS column_name, count(*) FILTER (WHERE "ingestion_timestamp" IS NULL) AS null_count, CASE WHEN count(*) > 0 THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE "ingestion_timestamp" IS NULL) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS null_percentage FROM t)
