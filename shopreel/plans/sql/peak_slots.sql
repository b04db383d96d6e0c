WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(screening_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(screening_time, '(Z|[+-]\d{2}:\d{2})$') THEN screening_time
                                         ELSE screening_time || 'Z' END AS TIMESTAMPTZ)) END AS screening_ts,
    row_number() OVER (PARTITION BY booking_id
      ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM booking_bronze),
silver AS (
  SELECT * FROM parsed WHERE rn = 1 AND screening_ts IS NOT NULL
    AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(screening_ts) <= 48 * 3600000000
    AND seats_booked BETWEEN 1 AND 10 AND ticket_price > 0),
g AS (SELECT theater_id, hour(screening_ts) AS hour_of_day, CAST(sum(seats_booked) AS BIGINT) AS seats
      FROM silver GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY theater_id ORDER BY seats DESC, hour_of_day) AS INTEGER) AS rank FROM g)
SELECT theater_id, rank, hour_of_day, seats FROM r WHERE rank <= 2
