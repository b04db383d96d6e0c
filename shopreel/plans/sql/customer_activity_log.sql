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
rb AS (SELECT *, CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(review_date, '(Z|[+-]\d{2}:\d{2})$') THEN review_date
                                         ELSE review_date || 'Z' END AS TIMESTAMPTZ)) END AS review_ts, row_number() OVER (PARTITION BY review_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM review_bronze),
rv0 AS (SELECT * FROM rb WHERE rn = 1 AND review_ts IS NOT NULL AND rating BETWEEN 1 AND 5),
words AS (SELECT review_id, unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS word FROM rv0),
hits AS (
  SELECT w.review_id, count(*) FILTER (WHERE l.kind = 'positive') AS pos, count(*) FILTER (WHERE l.kind = 'negative') AS neg
  FROM words w JOIN (SELECT DISTINCT lower(term) AS term, kind FROM text_lexicon) l ON w.word = l.term GROUP BY w.review_id),
rv AS (
  SELECT rv0.*, coalesce(h.pos, 0) AS pos, coalesce(h.neg, 0) AS neg,
    CASE WHEN coalesce(h.pos, 0) + coalesce(h.neg, 0) > 0 THEN (h.pos - h.neg) / (h.pos + h.neg) ELSE 0.0 END AS sentiment_score,
    CASE WHEN coalesce(h.pos, 0) > coalesce(h.neg, 0) THEN 'positive' WHEN coalesce(h.pos, 0) < coalesce(h.neg, 0) THEN 'negative'
         ELSE 'neutral' END AS sentiment_label
  FROM rv0 LEFT JOIN hits h USING (review_id)),
cat AS (SELECT product_id, anime_title_id FROM product_catalog)
SELECT customer_id, sale_ts AS ts, 'purchase' AS feed, transaction_id AS event_id, cat.anime_title_id, final_amount AS amount,
  CAST(NULL AS INTEGER) AS rating FROM tx LEFT JOIN cat USING (product_id)
UNION ALL SELECT customer_id, screening_ts, 'screening', booking_id, anime_title_id, total_amount, NULL FROM att
UNION ALL SELECT customer_id, review_ts, 'review', review_id, cat.anime_title_id, NULL, rating FROM rv LEFT JOIN cat USING (product_id)
