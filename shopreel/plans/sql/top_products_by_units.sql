WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM pos_bronze) WHERE rn = 1),
named AS (
  SELECT coalesce(c.product_name, l.product_name, 'Unknown') AS product_name,
         coalesce(l.quantity, 0) AS q,
         coalesce(round(CAST(CAST(l.unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 0) AS p
  FROM latest l LEFT JOIN product_catalog c ON l.product_id = c.product_id),
totals AS (
  SELECT product_name, CAST(sum(q) AS BIGINT) AS units, CAST(round(sum(q * p), 2) AS DOUBLE) AS revenue
  FROM named GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_name) AS INTEGER) AS rank, product_name, units, revenue
FROM totals ORDER BY units DESC, product_name LIMIT 5
