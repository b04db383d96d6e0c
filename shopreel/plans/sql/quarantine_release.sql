WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts,
    CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS price,
    row_number() OVER (PARTITION BY transaction_id
      ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM pos_bronze),
valid AS (
  SELECT CAST(strftime(sale_ts, '%Y%m%d') AS INTEGER) AS date_key,
    epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) > 48 * 3600000000 AS held,
    CAST(round(CAST(CAST(quantity * price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(20, 2)) AS amount
  FROM parsed WHERE rn = 1 AND sale_ts IS NOT NULL AND quantity > 0 AND unit_price > 0)
SELECT date_key, count(*) FILTER (NOT held) AS sales_before, CAST(coalesce(sum(amount) FILTER (NOT held), 0) AS DOUBLE) AS revenue_before,
  count(*) FILTER (held) AS sales_released, CAST(sum(amount) FILTER (held) AS DOUBLE) AS revenue_released
FROM valid GROUP BY date_key HAVING count(*) FILTER (held) > 0
