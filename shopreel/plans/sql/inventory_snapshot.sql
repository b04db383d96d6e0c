WITH mv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM stock_movements) WHERE rn = 1),
p AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS ts
  FROM mv),
v AS (SELECT * FROM p WHERE ts IS NOT NULL),
latest AS (
  SELECT product_id, warehouse_id, current_stock, reorder_level FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY ts DESC, update_id DESC) AS r FROM v)
  WHERE r = 1),
sup AS (
  SELECT product_id, warehouse_id, supplier_id FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY ts DESC, update_id DESC) AS r FROM v
    WHERE lower(regexp_replace(update_reason, '^\s+|\s+$', '', 'g')) = 'delivery') WHERE r = 1),
agg AS (SELECT product_id, warehouse_id, CAST(coalesce(sum(stock_change), 0) AS BIGINT) AS net_change,
               count(*) AS movements FROM v GROUP BY ALL)
SELECT a.product_id, a.warehouse_id, l.current_stock AS latest_stock, l.reorder_level, a.net_change, a.movements,
  s.supplier_id AS last_supplier_id, l.current_stock <= l.reorder_level AS needs_reorder
FROM agg a JOIN latest l USING (product_id, warehouse_id) LEFT JOIN sup s USING (product_id, warehouse_id)
