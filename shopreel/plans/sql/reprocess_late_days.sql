WITH newids AS (SELECT DISTINCT transaction_id FROM pos_bronze WHERE timezone('UTC', ingestion_timestamp) > TIMESTAMP '2025-06-15'),
fullx AS (SELECT transaction_id, CAST(strftime(sale_ts, '%Y%m%d') AS INTEGER) AS date_key, round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS amt FROM (
    SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM pos_bronze WHERE true)
  WHERE rn = 1 AND sale_ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) <= 48 * 3600000000 AND quantity > 0 AND unit_price > 0),
oldx AS (SELECT transaction_id, CAST(strftime(sale_ts, '%Y%m%d') AS INTEGER) AS date_key, round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS amt FROM (
    SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM pos_bronze WHERE timezone('UTC', ingestion_timestamp) <= TIMESTAMP '2025-06-15')
  WHERE rn = 1 AND sale_ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) <= 48 * 3600000000 AND quantity > 0 AND unit_price > 0),
touched AS (SELECT date_key FROM fullx JOIN newids USING (transaction_id) UNION SELECT date_key FROM oldx JOIN newids USING (transaction_id))
SELECT date_key, count(*) AS transactions, CAST(sum(amt) AS DOUBLE) AS revenue FROM fullx WHERE date_key IN (SELECT date_key FROM touched)
GROUP BY date_key
