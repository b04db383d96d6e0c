WITH s AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts FROM pos_bronze),
v AS (SELECT * FROM s WHERE sale_ts IS NOT NULL),
g AS (SELECT date_trunc('hour', sale_ts) AS window_start, count(*) AS transactions,
        sum(coalesce(quantity, 0) * coalesce(unit_price, 0.0)) AS revenue FROM v GROUP BY 1)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, transactions, revenue FROM g
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(sale_ts) FROM v) - INTERVAL 48 HOUR
