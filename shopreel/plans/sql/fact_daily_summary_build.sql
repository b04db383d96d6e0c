WITH r AS (SELECT *, timezone('UTC', extracted_at) AS ts, CAST(timezone('UTC', extracted_at) AS DATE) AS d FROM title_schedule),
lat AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY anime_id, d ORDER BY ts DESC) AS rn FROM r) WHERE rn = 1),
firstday AS (SELECT min(d) AS fd FROM r),
ch AS (
  SELECT *, row_number() OVER w AS pos,
    CASE WHEN row_number() OVER w = 1 THEN 1
         WHEN broadcast_start_date IS DISTINCT FROM lag(broadcast_start_date) OVER w
           OR broadcast_end_date IS DISTINCT FROM lag(broadcast_end_date) OVER w THEN 1
         ELSE 0 END AS nv
  FROM lat WINDOW w AS (PARTITION BY anime_id ORDER BY ts)),
v AS (SELECT *, sum(nv) OVER (PARTITION BY anime_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ver FROM ch),
vs AS (SELECT anime_id, ver, min(ts) AS start_ts, max(CASE WHEN pos = 1 THEN d END) AS first_seen FROM v GROUP BY ALL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY anime_id, ver ORDER BY ts DESC) AS k FROM v) WHERE k = 1),
x AS (
  SELECT vs.anime_id, vs.ver,
    CASE WHEN vs.first_seen = (SELECT fd FROM firstday) THEN TIMESTAMP '1900-01-01 00:00:00' ELSE vs.start_ts END AS effective_start,
    lead(vs.start_ts) OVER (PARTITION BY vs.anime_id ORDER BY vs.ver) AS effective_end,
    last.title, last.genre, last.season, last.studio, last.release_date, last.popularity_score,
    last.broadcast_start_date, last.broadcast_end_date
  FROM vs JOIN last USING (anime_id, ver)),
titles AS (
  SELECT anime_id, title, effective_start, effective_end FROM x),
bk AS (
  SELECT *,
    CASE WHEN regexp_full_match(screening_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(screening_time, '(Z|[+-]\d{2}:\d{2})$') THEN screening_time
                                         ELSE screening_time || 'Z' END AS TIMESTAMPTZ)) END AS screening_ts,
    row_number() OVER (PARTITION BY booking_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS brn
  FROM booking_bronze),
sc AS (
  SELECT * FROM bk WHERE brn = 1 AND screening_ts IS NOT NULL
    AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(screening_ts) <= 48 * 3600000000
    AND seats_booked BETWEEN 1 AND 10 AND ticket_price > 0),
matched AS (
  SELECT sc.booking_id, min(t.anime_id) AS anime_title_id FROM sc JOIN titles t
    ON lower(regexp_replace(sc.anime_title, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(t.title, '^\s+|\s+$', '', 'g'))
   AND t.effective_start <= sc.screening_ts AND (t.effective_end IS NULL OR sc.screening_ts < t.effective_end)
  GROUP BY sc.booking_id),
att AS (
SELECT sha256(sc.booking_id) AS attendance_key, sc.booking_id, sc.customer_id, m.anime_title_id,
  CAST(strftime(sc.screening_ts, '%Y%m%d') AS INTEGER) AS date_key, sc.theater_id,
  coalesce(replace(lower(regexp_replace(sc.ticket_type, '^\s+|\s+$', '', 'g')), ' ', '_'), 'unknown') AS ticket_type,
  sc.seats_booked, CAST(round(CAST(CAST(sc.ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ticket_price,
  CAST(round(sc.seats_booked * round(CAST(CAST(sc.ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS DOUBLE) AS total_ticket_amount,
  CAST(round(CAST(CAST(sc.concession_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS concession_amount,
  CAST(round(round(sc.seats_booked * round(CAST(CAST(sc.ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2)
             + coalesce(round(CAST(CAST(sc.concession_amount AS VARCHAR) AS DECIMAL(38, 10)), 2), 0), 2) AS DOUBLE) AS total_amount,
  coalesce(replace(lower(regexp_replace(sc.payment_method, '^\s+|\s+$', '', 'g')), ' ', '_'), 'unknown') AS payment_method,
  sc.screening_ts
FROM sc LEFT JOIN matched m USING (booking_id)),
pos AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM pos_bronze),
tx AS (
  SELECT transaction_id, customer_id, product_id, quantity, CAST(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS unit_price,
    CAST(round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS DOUBLE) AS total_amount, 0.0 AS discount_amount,
    CAST(round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS DOUBLE) AS final_amount, sale_ts, CAST(strftime(sale_ts, '%Y%m%d') AS INTEGER) AS date_key,
    coalesce(regexp_replace(channel, '^\s+|\s+$', '', 'g'), 'Unknown') AS channel, coalesce(regexp_replace(store_location, '^\s+|\s+$', '', 'g'), 'Unknown') AS store_location,
    epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) > 2 * 3600000000 AS is_late_arrival, TIMESTAMP '2025-07-03 00:00:00' AS processed_at
  FROM pos WHERE rn = 1 AND sale_ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) <= 48 * 3600000000 AND quantity > 0 AND unit_price > 0),
db AS (SELECT *, CASE WHEN regexp_full_match(shipment_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(shipment_date, '(Z|[+-]\d{2}:\d{2})$') THEN shipment_date
                                         ELSE shipment_date || 'Z' END AS TIMESTAMPTZ)) END AS shipment_ts, CASE WHEN regexp_full_match(expected_delivery, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(expected_delivery, '(Z|[+-]\d{2}:\d{2})$') THEN expected_delivery
                                         ELSE expected_delivery || 'Z' END AS TIMESTAMPTZ)) END AS delivery_ts, row_number() OVER (PARTITION BY update_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
       FROM delivery_bronze),
iv AS (
  SELECT update_id, product_id, replace(upper(supplier_id), '-', '') AS supplier_id, quantity_received, unit_cost,
    CAST(round(CAST(CAST(quantity_received * unit_cost AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_cost,
    shipment_ts, delivery_ts, CAST(strftime(shipment_ts, '%Y%m%d') AS INTEGER) AS date_key, upper(regexp_replace(warehouse_location, '^\s+|\s+$', '', 'g')) AS warehouse_location,
    epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(shipment_ts) > 2 * 3600000000 AS is_late_arrival, TIMESTAMP '2025-07-03 00:00:00' AS processed_at
  FROM db WHERE rn = 1 AND coalesce(lower(regexp_replace(quality_status, '^\s+|\s+$', '', 'g')) = 'approved', false)
    AND shipment_ts IS NOT NULL AND quantity_received > 0 AND unit_cost > 0),
rb AS (SELECT *, CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(review_date, '(Z|[+-]\d{2}:\d{2})$') THEN review_date
                                         ELSE review_date || 'Z' END AS TIMESTAMPTZ)) END AS review_ts, row_number() OVER (PARTITION BY review_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM review_bronze),
rv0 AS (SELECT * FROM rb WHERE rn = 1 AND review_ts IS NOT NULL AND rating BETWEEN 1 AND 5),
cat AS (SELECT product_id, anime_title_id FROM product_catalog),
days AS (SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)),
cal AS (SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date, dayname(full_date) AS day_name,
          dayofweek(full_date) IN (0, 6) AS is_weekend FROM days),
shop AS (SELECT date_key, sum(final_amount) AS amt, count(*) AS n FROM tx GROUP BY date_key),
topp AS (SELECT date_key, product_id FROM (SELECT date_key, product_id,
           row_number() OVER (PARTITION BY date_key ORDER BY sum(quantity) DESC, product_id) AS k
         FROM tx WHERE product_id IS NOT NULL GROUP BY date_key, product_id) WHERE k = 1),
cin AS (SELECT date_key, sum(seats_booked) AS tickets, sum(concession_amount) AS conc, sum(total_amount) AS amt FROM att GROUP BY date_key),
topt AS (SELECT date_key, anime_title_id FROM (SELECT date_key, anime_title_id,
           row_number() OVER (PARTITION BY date_key ORDER BY sum(seats_booked) DESC, anime_title_id) AS k
         FROM att WHERE anime_title_id IS NOT NULL GROUP BY date_key, anime_title_id) WHERE k = 1),
ppl AS (SELECT date_key, customer_id, max(shop) AS shop, max(cine) AS cine FROM (
          SELECT date_key, customer_id, 1 AS shop, 0 AS cine FROM tx WHERE customer_id IS NOT NULL AND customer_id <> ''
          UNION ALL SELECT date_key, customer_id, 0, 1 FROM att WHERE customer_id IS NOT NULL AND customer_id <> '') GROUP BY ALL),
pg AS (SELECT date_key, sum(shop) AS uc, sum(cine) AS ucc, count(*) FILTER (WHERE shop = 1 AND cine = 1) AS cross_c, count(*) AS tu
       FROM ppl GROUP BY date_key),
inv AS (SELECT date_key, sum(quantity_received) AS rec, sum(total_cost) AS val FROM iv GROUP BY date_key),
rvd AS (SELECT CAST(strftime(review_ts, '%Y%m%d') AS INTEGER) AS date_key, count(*) AS n, avg(rating) AS ar FROM rv0 GROUP BY ALL)
SELECT cal.date_key, cal.full_date, cal.day_name, cal.is_weekend,
  CAST(coalesce(shop.amt, 0) AS DOUBLE) AS total_sales_amount, CAST(coalesce(shop.n, 0) AS BIGINT) AS total_transactions,
  CAST(coalesce(pg.uc, 0) AS BIGINT) AS unique_customers,
  CASE WHEN shop.n > 0 THEN CAST(shop.amt AS DOUBLE) / shop.n END AS avg_order_value, topp.product_id AS top_selling_product,
  CAST(coalesce(cin.tickets, 0) AS BIGINT) AS total_tickets_sold, CAST(coalesce(cin.conc, 0) AS DOUBLE) AS total_concessions,
  CAST(coalesce(cin.amt, 0) AS DOUBLE) AS total_cinema_revenue, CAST(coalesce(pg.ucc, 0) AS BIGINT) AS unique_cinema_customers,
  topt.anime_title_id AS top_anime_title, CAST(coalesce(pg.cross_c, 0) AS BIGINT) AS cross_channel_customers,
  CASE WHEN pg.uc > 0 THEN pg.cross_c / pg.uc END AS store_to_cinema_conversion_rate,
  CAST(coalesce(inv.rec, 0) AS BIGINT) AS inventory_received, CAST(coalesce(inv.val, 0) AS DOUBLE) AS inventory_value,
  CAST(coalesce(rvd.n, 0) AS BIGINT) AS total_reviews, rvd.ar AS avg_rating,
  CAST(coalesce(shop.amt, 0) + coalesce(cin.amt, 0) AS DOUBLE) AS total_revenue, CAST(coalesce(pg.tu, 0) AS BIGINT) AS total_unique_customers
FROM cal LEFT JOIN shop USING (date_key) LEFT JOIN topp USING (date_key) LEFT JOIN cin USING (date_key) LEFT JOIN topt USING (date_key)
  LEFT JOIN pg USING (date_key) LEFT JOIN inv USING (date_key) LEFT JOIN rvd USING (date_key)
