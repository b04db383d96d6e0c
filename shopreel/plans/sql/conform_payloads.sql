WITH m AS (
  SELECT "partition", "offset", TRY(decode(value)) AS v FROM topic_messages WHERE topic = 'cinema-sales'),
o AS (SELECT * FROM m WHERE v IS NOT NULL AND json_valid(v) AND CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END
        AND list_contains(json_keys(v), 'booking_id')),
t AS (SELECT "partition", "offset",
        json_extract_string(v, '$.booking_id') AS booking_id, json_extract_string(v, '$.customer_id') AS customer_id,
        coalesce(json_extract_string(v, '$.anime_title'), json_extract_string(v, '$.movie_title')) AS anime_title,
        coalesce(json_extract_string(v, '$.screening_time'),
                 json_extract_string(v, '$.booking_date') || 'T' || json_extract_string(v, '$.show_time') || ':00') AS screening_time,
        json_extract_string(v, '$.ticket_type') AS ticket_type,
        TRY_CAST(json_extract_string(v, '$.seats_booked') AS DECIMAL(38, 10)) AS seats,
        CAST(TRY_CAST(json_extract_string(v, '$.ticket_price') AS DECIMAL(38, 10)) AS DOUBLE) AS ticket_price,
        CAST(TRY_CAST(json_extract_string(v, '$.concession_amount') AS DECIMAL(38, 10)) AS DOUBLE) AS concession_amount,
        json_extract_string(v, '$.theater_id') AS theater_id, json_extract_string(v, '$.payment_method') AS payment_method
      FROM o)
SELECT "partition", "offset", booking_id, customer_id, anime_title, screening_time, ticket_type,
  CASE WHEN seats = floor(seats) THEN CAST(seats AS INTEGER) END AS seats_booked, ticket_price, concession_amount, theater_id, payment_method
FROM t
