WITH pos AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM pos_bronze),
tx AS (
  SELECT transaction_id, customer_id, product_id, quantity, CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS unit_price,
    CAST(round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS DOUBLE) AS total_amount, 0.0 AS discount_amount,
    CAST(round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS DOUBLE) AS final_amount, sale_ts, CAST(strftime(sale_ts, '%Y%m%d') AS INTEGER) AS date_key,
    coalesce(regexp_replace(channel, '^\s+|\s+$', '', 'g'), 'Unknown') AS channel, coalesce(regexp_replace(store_location, '^\s+|\s+$', '', 'g'), 'Unknown') AS store_location,
    epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) > 2 * 3600000000 AS is_late_arrival, TIMESTAMP '2025-07-03 00:00:00' AS processed_at
  FROM pos WHERE rn = 1 AND sale_ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) <= 48 * 3600000000 AND quantity > 0 AND unit_price > 0),
r AS (SELECT *, timezone('UTC', extracted_at) AS ts, CAST(timezone('UTC', extracted_at) AS DATE) AS d FROM customer_snapshots),
lat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, d ORDER BY ts DESC) AS rn FROM r) WHERE rn = 1),
firstday AS (SELECT min(d) AS fd FROM r),
ch AS (
  SELECT *, row_number() OVER w AS pos,
    CASE WHEN row_number() OVER w = 1 THEN 1
         WHEN segment IS DISTINCT FROM lag(segment) OVER w OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER w THEN 1
         ELSE 0 END AS nv
  FROM lat WINDOW w AS (PARTITION BY customer_id ORDER BY ts)),
v AS (SELECT *, sum(nv) OVER (PARTITION BY customer_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ver FROM ch),
vs AS (
  SELECT customer_id, ver, min(ts) AS start_ts, max(CASE WHEN pos = 1 THEN d END) AS first_seen FROM v GROUP BY ALL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, ver ORDER BY ts DESC) AS k FROM v) WHERE k = 1),
x AS (
  SELECT vs.customer_id, vs.ver,
    CASE WHEN vs.first_seen = (SELECT fd FROM firstday) THEN TIMESTAMP '1900-01-01 00:00:00' ELSE vs.start_ts END AS effective_start,
    lead(vs.start_ts) OVER (PARTITION BY vs.customer_id ORDER BY vs.ver) AS effective_end,
    last.name, last.email, last.signup_date, last.segment, last.loyalty_tier, last.preferred_genres
  FROM vs JOIN last USING (customer_id, ver)),
dim AS (SELECT sha256(customer_id || '|' || strftime(effective_start, '%Y-%m-%d %H:%M:%S')) AS customer_key, customer_id, name, email,
  signup_date, segment, loyalty_tier, preferred_genres, effective_start, effective_end, effective_end IS NULL AS is_current
FROM x),
c AS (SELECT product_id, regexp_replace(category, '^\s+|\s+$', '', 'g') AS category FROM product_catalog),
e AS (SELECT tx.transaction_id, tx.customer_id, tx.product_id, tx.sale_ts, tx.final_amount, c.category, d.segment, tx.quantity, tx.date_key,
        CASE WHEN month(tx.sale_ts) IN (12, 1, 2) THEN 'winter' WHEN month(tx.sale_ts) IN (3, 4, 5) THEN 'spring'
             WHEN month(tx.sale_ts) IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season
      FROM tx LEFT JOIN c USING (product_id)
      LEFT JOIN dim d ON d.customer_id = tx.customer_id AND d.effective_start <= tx.sale_ts
                     AND (d.effective_end IS NULL OR tx.sale_ts < d.effective_end))
SELECT date_key, category, segment, CAST(sum(final_amount) AS DOUBLE) AS revenue, count(*) AS transactions,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(round(CAST(CAST(sum(quantity) / count(*) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS basket_size
FROM e GROUP BY date_key, category, segment
