WITH mv0 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS urn FROM stock_movements) WHERE urn = 1),
mv AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS ts FROM mv0),
p AS (SELECT * FROM mv WHERE ts IS NOT NULL),
o AS (SELECT *, sum(coalesce(stock_change, 0)) OVER (PARTITION BY product_id, warehouse_id ORDER BY ts, update_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net,
        first_value(current_stock - stock_change) OVER (PARTITION BY product_id, warehouse_id ORDER BY ts, update_id) AS opening
      FROM p)
SELECT update_id, product_id, warehouse_id, ts, stock_change, CAST(running_net AS BIGINT) AS running_net, current_stock AS reported_stock,
  CAST(current_stock - (opening + running_net) AS BIGINT) AS discrepancy
FROM o
