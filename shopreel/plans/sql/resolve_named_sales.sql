WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts,
    CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS price,
    row_number() OVER (PARTITION BY transaction_id
      ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM pos_bronze),
sales AS (
  SELECT transaction_id, product_name, lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) AS name,
    CAST(round(CAST(CAST(quantity * price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS final_amount
  FROM parsed WHERE rn = 1 AND quantity > 0 AND unit_price > 0 AND coalesce(product_id, '') = ''
    AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) <= 48 * 3600000000),
titles AS (
  SELECT anime_id, title FROM title_schedule QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY extracted_at DESC) = 1),
products AS (
  SELECT product_id, anime_title_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category,
    lower(regexp_replace(title || ' ' || regexp_replace(category, '^\s+|\s+$', '', 'g'), '^\s+|\s+$', '', 'g')) AS name
  FROM product_catalog JOIN titles ON anime_title_id = anime_id)
SELECT transaction_id, product_name, count(product_id) AS candidates,
  CASE WHEN count(DISTINCT product_id) = 1 THEN min(product_id) END AS product_id,
  CASE WHEN count(DISTINCT anime_title_id) = 1 THEN min(anime_title_id) END AS anime_title_id,
  CASE WHEN count(DISTINCT category) = 1 THEN min(category) END AS category, final_amount
FROM sales LEFT JOIN products USING (name) GROUP BY transaction_id, product_name, final_amount
