WITH d AS (SELECT *, CASE WHEN regexp_full_match(shipment_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(shipment_date, '(Z|[+-]\d{2}:\d{2})$') THEN shipment_date
                                         ELSE shipment_date || 'Z' END AS TIMESTAMPTZ)) END AS ship_ts, row_number() OVER (PARTITION BY update_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM delivery_bronze)
SELECT update_id, product_id, supplier_id, quantity_received, unit_cost,
  CAST(round(CAST(CAST(quantity_received * unit_cost AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_cost,
  ship_ts AS shipment_ts, warehouse_location, quality_status,
  CAST(trunc((epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ship_ts)) / 1000000) AS BIGINT) / 3600.0 AS late_arrival_hours,
  'late_arrival' AS processing_type, 'high' AS priority, TIMESTAMP '2025-07-03 00:00:00' AS processed_at
FROM d WHERE rn = 1 AND ship_ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ship_ts) > 24 * 3600000000
