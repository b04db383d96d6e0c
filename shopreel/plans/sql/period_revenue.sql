WITH pos AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS ts,
    row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM pos_bronze),
tx AS (
  SELECT CAST(ts AS DATE) AS d, customer_id,
    round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS amt
  FROM pos WHERE rn = 1 AND ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ts) <= 48 * 3600000000
    AND quantity > 0 AND unit_price > 0),
p AS (SELECT 'day' AS grain, d AS period_start, customer_id, amt FROM tx
      UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), customer_id, amt FROM tx
      UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), customer_id, amt FROM tx)
SELECT grain, period_start, CAST(round(sum(amt), 2) AS DOUBLE) AS revenue, count(*) AS transactions,
  count(DISTINCT CASE WHEN customer_id <> '' THEN customer_id END) AS customers
FROM p GROUP BY grain, period_start
