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
  FROM vs JOIN last USING (anime_id, ver))
SELECT sha256(anime_id || '|' || strftime(effective_start, '%Y-%m-%d %H:%M:%S')) AS title_key, anime_id AS anime_title_id,
  title AS title_name, genre, season, studio, release_date, popularity_score,
  CASE WHEN DATE '2025-07-03' < broadcast_start_date THEN 'upcoming'
       WHEN broadcast_end_date IS NOT NULL AND broadcast_end_date < DATE '2025-07-03' THEN 'ended' ELSE 'airing' END AS status,
  broadcast_start_date, broadcast_end_date, effective_start, effective_end, effective_end IS NULL AS is_current
FROM x
