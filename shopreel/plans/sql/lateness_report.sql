WITH ev AS (
  SELECT 'sales' AS feed, timestamp AS t, ingestion_timestamp FROM pos_bronze
  UNION ALL SELECT 'bookings', screening_time, ingestion_timestamp FROM booking_bronze
  UNION ALL SELECT 'deliveries', shipment_date, ingestion_timestamp FROM delivery_bronze
  UNION ALL SELECT 'reviews', review_date, ingestion_timestamp FROM review_bronze),
p AS (
  SELECT feed, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS arrival_date,
    epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(
      CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
        THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END
                                      AS TIMESTAMPTZ)) END) AS d
  FROM ev),
r AS (SELECT *, CASE WHEN d IS NULL OR d > 48 * 3600000000 THEN 'quarantine' WHEN d > 2 * 3600000000 THEN 'late'
                     ELSE 'on_time' END AS route FROM p)
SELECT feed, arrival_date, count(*) AS rows,
  CAST(round(CAST(count(*) FILTER (WHERE route = 'late') * 100.0 / count(*) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS late_pct,
  CAST(round(CAST(count(*) FILTER (WHERE route = 'quarantine') * 100.0 / count(*) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS quarantine_pct,
  CAST(round(CAST(count(*) FILTER (WHERE route = 'on_time') * 100.0 / count(*) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS on_time_pct,
  CAST(round(CAST(CAST(max(d) / 3600000000.0 AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS worst_delay_hours
FROM r GROUP BY feed, arrival_date
