WITH pos AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS sale_ts,
    row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM pos_bronze),
tx AS (
  SELECT transaction_id, customer_id, product_id, quantity, sale_ts, round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS final_amount
  FROM pos WHERE rn = 1 AND sale_ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(sale_ts) <= 48 * 3600000000
    AND quantity > 0 AND unit_price > 0),
bk AS (
  SELECT *, CASE WHEN regexp_full_match(screening_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(screening_time, '(Z|[+-]\d{2}:\d{2})$') THEN screening_time
                                         ELSE screening_time || 'Z' END AS TIMESTAMPTZ)) END AS screening_ts,
    row_number() OVER (PARTITION BY booking_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM booking_bronze),
sc AS (
  SELECT booking_id, customer_id, screening_ts, seats_booked,
    round(round(seats_booked * round(CAST(CAST(ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) + coalesce(round(CAST(CAST(concession_amount AS VARCHAR) AS DECIMAL(38, 10)), 2), 0), 2) AS total_amount
  FROM bk WHERE rn = 1 AND screening_ts IS NOT NULL
    AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(screening_ts) <= 48 * 3600000000
    AND seats_booked BETWEEN 1 AND 10 AND ticket_price > 0),
rb AS (
  SELECT *, CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(review_date, '(Z|[+-]\d{2}:\d{2})$') THEN review_date
                                         ELSE review_date || 'Z' END AS TIMESTAMPTZ)) END AS review_ts,
    row_number() OVER (PARTITION BY review_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM review_bronze),
rv AS (SELECT review_id, customer_id, product_id, rating, review_ts FROM rb WHERE rn = 1 AND review_ts IS NOT NULL AND rating BETWEEN 1 AND 5),
act AS (
  SELECT customer_id, sale_ts AS ts, 'purchase' AS feed, transaction_id AS event_id, final_amount AS amount, NULL AS rating FROM tx
  UNION ALL SELECT customer_id, screening_ts, 'screening', booking_id, total_amount, NULL FROM sc
  UNION ALL SELECT customer_id, review_ts, 'review', review_id, NULL, rating FROM rv),
prof AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS prn FROM customer_snapshots)
  WHERE prn = 1),
a AS (SELECT * FROM act WHERE customer_id IS NOT NULL AND customer_id <> ''),
g AS (
  SELECT customer_id, max(ts) FILTER (WHERE ts < TIMESTAMP '2025-05-01') AS last_ts,
    count(*) FILTER (WHERE ts < TIMESTAMP '2025-05-01') AS frequency,
    sum(amount) FILTER (WHERE ts < TIMESTAMP '2025-05-01') AS m,
    count(DISTINCT feed) FILTER (WHERE ts < TIMESTAMP '2025-05-01') AS feeds_used,
    count(*) FILTER (WHERE ts >= TIMESTAMP '2025-05-01' AND ts < TIMESTAMP '2025-05-01' + INTERVAL 60 DAY) AS future
  FROM a GROUP BY customer_id)
SELECT customer_id, CAST(DATE '2025-05-01' - CAST(last_ts AS DATE) AS INTEGER) AS recency_days, frequency,
  CAST(round(coalesce(m, 0), 2) AS DOUBLE) AS monetary, CAST(feeds_used AS INTEGER) AS feeds_used, future = 0 AS churned
FROM g WHERE frequency > 0
