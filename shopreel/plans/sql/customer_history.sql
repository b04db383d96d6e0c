WITH bk AS (SELECT *, CASE WHEN regexp_full_match(screening_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(screening_time, '(Z|[+-]\d{2}:\d{2})$') THEN screening_time
                                         ELSE screening_time || 'Z' END AS TIMESTAMPTZ)) END AS screening_ts, row_number() OVER (PARTITION BY booking_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM booking_bronze),
sc AS (
  SELECT booking_id, customer_id, anime_title, screening_ts, CAST(strftime(screening_ts, '%Y%m%d') AS INTEGER) AS date_key, coalesce(replace(lower(regexp_replace(ticket_type, '^\s+|\s+$', '', 'g')), ' ', '_'), 'unknown') AS ticket_type,
    seats_booked, CAST(round(CAST(CAST(ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ticket_price,
    CAST(round(seats_booked * round(CAST(CAST(ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS DOUBLE) AS total_ticket_amount,
    CAST(round(CAST(CAST(concession_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS concession_amount,
    CAST(round(round(seats_booked * round(CAST(CAST(ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) + coalesce(round(CAST(CAST(concession_amount AS VARCHAR) AS DECIMAL(38, 10)), 2), 0), 2) AS DOUBLE) AS total_amount,
    theater_id, coalesce(replace(lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')), ' ', '_'), 'unknown') AS payment_method, TIMESTAMP '2025-07-03 00:00:00' AS processed_at
  FROM bk WHERE rn = 1 AND screening_ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(screening_ts) <= 48 * 3600000000
    AND seats_booked BETWEEN 1 AND 10 AND ticket_price > 0),
b AS (SELECT * FROM sc WHERE customer_id IS NOT NULL AND customer_id <> ''),
o AS (SELECT booking_id, customer_id, screening_ts,
        count(*) OVER w - 1 AS prior_visits,
        coalesce(sum(total_amount) OVER (PARTITION BY customer_id ORDER BY screening_ts, booking_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ps,
        lag(screening_ts) OVER (PARTITION BY customer_id ORDER BY screening_ts, booking_id) AS prev
      FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY screening_ts, booking_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT booking_id, customer_id, screening_ts, CAST(prior_visits AS BIGINT) AS prior_visits, CAST(round(CAST(CAST(ps AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS prior_spend,
  CAST(CAST(screening_ts AS DATE) - CAST(prev AS DATE) AS INTEGER) AS days_since_last
FROM o
