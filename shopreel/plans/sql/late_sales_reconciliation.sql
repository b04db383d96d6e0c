WITH l AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM pos_bronze)
SELECT transaction_id, customer_id, product_id, quantity, unit_price, sale_ts, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
  channel, store_location, true AS is_late_arrival, true AS reconciliation_required, TIMESTAMP '2025-07-03 00:00:00' AS processed_at
FROM l WHERE rn = 1 AND sale_ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) > 2 * 3600000000
