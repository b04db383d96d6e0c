WITH pos AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM pos_bronze),
tx AS (
  SELECT transaction_id, customer_id, product_id, quantity, CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS unit_price,
    CAST(round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS DOUBLE) AS total_amount, 0.0 AS discount_amount,
    CAST(round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS DOUBLE) AS final_amount, sale_ts, CAST(strftime(sale_ts, '%Y%m%d') AS INTEGER) AS date_key,
    coalesce(regexp_replace(channel, '^\s+|\s+$', '', 'g'), 'Unknown') AS channel, coalesce(regexp_replace(store_location, '^\s+|\s+$', '', 'g'), 'Unknown') AS store_location,
    epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) > 2 * 3600000000 AS is_late_arrival, TIMESTAMP '2025-07-03 00:00:00' AS processed_at
  FROM pos WHERE rn = 1 AND sale_ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) <= 48 * 3600000000 AND quantity > 0 AND unit_price > 0),
mv0 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS urn FROM stock_movements) WHERE urn = 1),
mv AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS ts FROM mv0),
mvp AS (SELECT * FROM mv WHERE ts IS NOT NULL),
latest AS (
  SELECT product_id, warehouse_id, current_stock FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY ts DESC, update_id DESC) AS r FROM mvp) WHERE r = 1),
stock AS (SELECT product_id, CAST(sum(coalesce(current_stock, 0)) AS BIGINT) AS stock FROM latest GROUP BY product_id),
span AS (SELECT CAST(max(CAST(sale_ts AS DATE)) - min(CAST(sale_ts AS DATE)) + 1 AS DOUBLE) AS days FROM tx),
sold AS (SELECT product_id, sum(quantity) AS units FROM tx GROUP BY product_id),
j AS (SELECT s.product_id, s.stock, coalesce(sold.units, 0) / span.days AS daily_demand FROM stock s LEFT JOIN sold USING (product_id), span)
SELECT product_id, stock, daily_demand, daily_demand * 7 AS reorder_point,
  CASE WHEN stock < daily_demand * 7 THEN 'low' WHEN stock > daily_demand * 90 THEN 'overstocked' ELSE 'ok' END AS status,
  CAST(CASE WHEN stock < daily_demand * 7 THEN ceil(daily_demand * 7 - stock) ELSE 0 END AS BIGINT) AS suggested_order
FROM j
