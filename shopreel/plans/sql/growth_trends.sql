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
g AS (SELECT CAST(date_trunc('month', sale_ts) AS DATE) AS month, sum(final_amount) AS rev,
        count(DISTINCT CASE WHEN customer_id <> '' THEN customer_id END) AS customers, sum(quantity) AS units FROM tx GROUP BY ALL),
months AS (SELECT CAST(m AS DATE) AS month FROM range((SELECT min(month) FROM g), (SELECT max(month) FROM g) + INTERVAL 1 MONTH,
                                                INTERVAL 1 MONTH) t(m)),
j AS (SELECT months.month, coalesce(g.rev, 0) AS revenue, coalesce(g.customers, 0) AS customers, coalesce(g.units, 0) AS units
      FROM months LEFT JOIN g USING (month)),
l AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS pr, lag(customers) OVER (ORDER BY month) AS pc,
        lag(units) OVER (ORDER BY month) AS pu FROM j)
SELECT month, CAST(revenue AS DOUBLE) AS revenue, CAST(customers AS BIGINT) AS customers, CAST(units AS BIGINT) AS units,
  CASE WHEN pr <> 0 THEN CAST(round(CAST(revenue AS DECIMAL(30, 2)) * 100 / CAST(pr AS DECIMAL(30, 2)) - 100, 2) AS DOUBLE) END AS revenue_change_pct,
  CASE WHEN pc <> 0 THEN CAST(round(CAST(CAST((customers - pc) * 100.0 / pc AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS customers_change_pct,
  CASE WHEN pu <> 0 THEN CAST(round(CAST(CAST((units - pu) * 100.0 / pu AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS units_change_pct
FROM l
