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
  SELECT anime_id, title, genre, studio, season, effective_start, effective_end FROM x),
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
  SELECT sc.booking_id, min(t.anime_id) AS anime_title_id, arg_min(t.genre, t.anime_id) AS genre, arg_min(t.studio, t.anime_id) AS studio, arg_min(t.season, t.anime_id) AS season FROM sc JOIN titles t
    ON lower(regexp_replace(sc.anime_title, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(t.title, '^\s+|\s+$', '', 'g'))
   AND t.effective_start <= sc.screening_ts AND (t.effective_end IS NULL OR sc.screening_ts < t.effective_end)
  GROUP BY sc.booking_id),
att AS (
  SELECT sc.booking_id, sc.customer_id, sc.theater_id, sc.seats_booked, sc.screening_ts, m.anime_title_id, m.genre,
    round(round(sc.seats_booked * round(CAST(CAST(sc.ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 2)
          + coalesce(round(CAST(CAST(sc.concession_amount AS VARCHAR) AS DECIMAL(38, 10)), 2), 0), 2) AS total_amount
  FROM sc LEFT JOIN matched m USING (booking_id)),
prof AS (SELECT customer_id, birth_year FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS prn
         FROM customer_snapshots) WHERE prn = 1),
e AS (SELECT sc.booking_id, sc.customer_id, m.anime_title_id, m.genre, m.studio, m.season,
        CAST(round(CAST(CAST(sc.ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ticket_price,
        CASE WHEN p.birth_year > 1900 AND p.birth_year <= 2025 THEN p.birth_year END AS birth_year
      FROM sc LEFT JOIN matched m USING (booking_id) LEFT JOIN prof p ON p.customer_id = sc.customer_id)
SELECT booking_id, customer_id, anime_title_id, genre, studio, season, ticket_price,
  CASE WHEN ticket_price IS NULL THEN NULL WHEN ticket_price < 15 THEN 'budget' WHEN ticket_price < 25 THEN 'standard' ELSE 'premium' END AS price_tier,
  birth_year, CAST(10 * floor((2025 - birth_year) / 10) AS INTEGER) AS age_decade
FROM e
