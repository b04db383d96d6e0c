WITH pos AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM pos_bronze),
tx AS (
  SELECT transaction_id, customer_id, product_id, quantity, CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS unit_price,
    CAST(round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS DOUBLE) AS total_amount, 0.0 AS discount_amount,
    CAST(round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS DOUBLE) AS final_amount, sale_ts, CAST(strftime(sale_ts, '%Y%m%d') AS INTEGER) AS date_key,
    coalesce(regexp_replace(channel, '^\s+|\s+$', '', 'g'), 'Unknown') AS channel, coalesce(regexp_replace(store_location, '^\s+|\s+$', '', 'g'), 'Unknown') AS store_location,
    epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) > 2 * 3600000000 AS is_late_arrival, TIMESTAMP '2025-07-03 00:00:00' AS processed_at
  FROM pos WHERE rn = 1 AND sale_ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) <= 48 * 3600000000 AND quantity > 0 AND unit_price > 0)
SELECT transaction_id, customer_id, product_id, quantity, unit_price, final_amount, sale_ts, strftime(sale_ts, '%Y-%m-%d') AS date FROM tx
