WITH pos AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS ts,
    row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM pos_bronze),
tx AS (
  SELECT CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_key,
    round(quantity * round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2) AS amt
  FROM pos WHERE rn = 1 AND ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ts) <= 48 * 3600000000
    AND quantity > 0 AND unit_price > 0),
bk AS (
  SELECT *,
    CASE WHEN regexp_full_match(screening_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(screening_time, '(Z|[+-]\d{2}:\d{2})$') THEN screening_time
                                         ELSE screening_time || 'Z' END AS TIMESTAMPTZ)) END AS ts,
    row_number() OVER (PARTITION BY booking_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM booking_bronze),
sc AS (
  SELECT CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS date_key, seats_booked,
    round(round(seats_booked * round(CAST(CAST(ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2)
          + coalesce(round(CAST(CAST(concession_amount AS VARCHAR) AS DECIMAL(38, 10)), 2), 0), 2) AS amt
  FROM bk WHERE rn = 1 AND ts IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ts) <= 48 * 3600000000
    AND seats_booked BETWEEN 1 AND 10 AND ticket_price > 0),
a AS (SELECT date_key, sum(amt) AS rev, count(*) AS n FROM tx GROUP BY date_key),
b AS (SELECT date_key, sum(amt) AS crev, sum(seats_booked) AS tickets FROM sc GROUP BY date_key)
SELECT coalesce(a.date_key, b.date_key) AS date_key, CAST(coalesce(round(a.rev, 2), 0) AS DOUBLE) AS revenue,
  CAST(coalesce(a.n, 0) AS BIGINT) AS transactions,
  CASE WHEN a.n > 0 THEN CAST(round(a.rev / a.n, 2) AS DOUBLE) END AS avg_transaction_value,
  CAST(coalesce(round(b.crev, 2), 0) AS DOUBLE) AS cinema_revenue, CAST(coalesce(b.tickets, 0) AS BIGINT) AS tickets
FROM a FULL OUTER JOIN b ON a.date_key = b.date_key
