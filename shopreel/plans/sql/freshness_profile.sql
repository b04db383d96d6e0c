SELECT count(*) AS total_records,
  count(*) FILTER (WHERE timezone('UTC', ingestion_timestamp) >= TIMESTAMP '2025-07-02 00:00:00') AS fresh_records,
  count(*) - count(*) FILTER (WHERE timezone('UTC', ingestion_timestamp) >= TIMESTAMP '2025-07-02 00:00:00') AS stale_records,
  CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE timezone('UTC', ingestion_timestamp)
    >= TIMESTAMP '2025-07-02 00:00:00') * 100.0 / count(*) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END
    AS freshness_percentage
FROM pos_bronze
