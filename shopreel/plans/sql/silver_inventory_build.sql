WITH db AS (SELECT *, CASE WHEN regexp_full_match(shipment_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(shipment_date, '(Z|[+-]\d{2}:\d{2})$') THEN shipment_date
                                         ELSE shipment_date || 'Z' END AS TIMESTAMPTZ)) END AS shipment_ts, CASE WHEN regexp_full_match(expected_delivery, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(expected_delivery, '(Z|[+-]\d{2}:\d{2})$') THEN expected_delivery
                                         ELSE expected_delivery || 'Z' END AS TIMESTAMPTZ)) END AS delivery_ts, row_number() OVER (PARTITION BY update_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
       FROM delivery_bronze),
iv AS (
  SELECT update_id, product_id, replace(upper(supplier_id), '-', '') AS supplier_id, quantity_received, unit_cost,
    CAST(round(CAST(CAST(quantity_received * unit_cost AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_cost,
    shipment_ts, delivery_ts, CAST(strftime(shipment_ts, '%Y%m%d') AS INTEGER) AS date_key, upper(regexp_replace(warehouse_location, '^\s+|\s+$', '', 'g')) AS warehouse_location,
    epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(shipment_ts) > 2 * 3600000000 AS is_late_arrival, TIMESTAMP '2025-07-03 00:00:00' AS processed_at
  FROM db WHERE rn = 1 AND coalesce(lower(regexp_replace(quality_status, '^\s+|\s+$', '', 'g')) = 'approved', false)
    AND shipment_ts IS NOT NULL AND quantity_received > 0 AND unit_cost > 0)
SELECT * FROM iv
