SELECT count(*) AS total_records, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid_records,
  count(*) - count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS invalid_records,
  CASE WHEN count(*) > 0 THEN CAST(round(CAST(count(*) FILTER (WHERE rating BETWEEN 1 AND 5) * 100.0 / count(*)
    AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS valid_percentage
FROM review_bronze
