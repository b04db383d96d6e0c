WITH s AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts,
    row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp, "partition", "offset") AS rn FROM pos_bronze)
SELECT transaction_id, customer_id, product_id, quantity, unit_price, sale_ts, "partition", "offset",
  timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
FROM (SELECT * FROM s WHERE sale_ts IS NOT NULL) x
WHERE rn = (SELECT min(rn) FROM s s2 WHERE s2.transaction_id = x.transaction_id AND s2.sale_ts IS NOT NULL)
