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
fa AS (SELECT sc.booking_id, sc.seats_booked, m.anime_title_id FROM sc LEFT JOIN matched m USING (booking_id)),
rv1 AS (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(review_date, '(Z|[+-]\d{2}:\d{2})$') THEN review_date
                                         ELSE review_date || 'Z' END AS TIMESTAMPTZ)) END AS review_ts, row_number() OVER (PARTITION BY review_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rrn FROM review_bronze)
        WHERE rrn = 1 AND review_ts IS NOT NULL AND rating BETWEEN 1 AND 5),
names AS (SELECT lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS nm, min(anime_id) AS anime_title_id FROM title_schedule GROUP BY 1),
rt AS (SELECT n.anime_title_id, CAST(round(CAST(CAST(avg(rv1.rating) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_rating, count(*) AS reviews
       FROM rv1 JOIN names n ON lower(regexp_replace(rv1.anime_title, '^\s+|\s+$', '', 'g')) = n.nm GROUP BY n.anime_title_id),
tk AS (SELECT anime_title_id, sum(seats_booked) AS tickets FROM fa WHERE anime_title_id IS NOT NULL GROUP BY 1),
j AS (SELECT rt.*, CAST(coalesce(tk.tickets, 0) AS BIGINT) AS tickets FROM rt LEFT JOIN tk USING (anime_title_id))
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, reviews DESC, anime_title_id) AS INTEGER) AS rank, anime_title_id, avg_rating,
  reviews, tickets FROM j ORDER BY avg_rating DESC, reviews DESC, anime_title_id LIMIT 3
