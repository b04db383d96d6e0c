WITH long AS (
  SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS v FROM pos_bronze
  UNION ALL SELECT 'unit_price', unit_price FROM pos_bronze)
SELECT column_name, count(v) AS count, count(DISTINCT v) AS distinct_count, min(v) AS min, max(v) AS max,
  avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM long GROUP BY column_name
