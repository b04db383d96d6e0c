WITH customers AS (
  SELECT customer_id AS entity_id, timezone('UTC', extracted_at) AS changed_at, CAST(COLUMNS(* EXCLUDE (customer_id, extracted_at)) AS VARCHAR)
  FROM customer_snapshots
  QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(timezone('UTC', extracted_at) AS DATE) ORDER BY extracted_at DESC) = 1),
titles AS (
  SELECT anime_id AS entity_id, timezone('UTC', extracted_at) AS changed_at, CAST(COLUMNS(* EXCLUDE (anime_id, extracted_at)) AS VARCHAR)
  FROM title_schedule
  QUALIFY row_number() OVER (PARTITION BY anime_id, CAST(timezone('UTC', extracted_at) AS DATE) ORDER BY extracted_at DESC) = 1),
sent AS (
  SELECT 'customer' AS entity, entity_id, attribute, new_value, changed_at
  FROM customers UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (COLUMNS(* EXCLUDE (entity_id, changed_at))))
  UNION ALL
  SELECT 'title', entity_id, attribute, new_value, changed_at
  FROM titles UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (COLUMNS(* EXCLUDE (entity_id, changed_at))))),
compared AS (
  SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS n FROM sent
  WINDOW w AS (PARTITION BY entity, entity_id, attribute ORDER BY changed_at))
SELECT entity, entity_id, attribute, old_value, new_value, changed_at FROM compared WHERE n > 1 AND old_value IS DISTINCT FROM new_value
