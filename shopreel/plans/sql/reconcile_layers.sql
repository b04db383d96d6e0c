WITH f AS (SELECT 'sales' AS feed, count(*) AS bronze_rows, count(*) FILTER (WHERE rn > 1) AS superseded,
    count(*) FILTER (WHERE rn = 1 AND NOT (false) AND NOT ((ets IS NULL OR epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ets) > 48 * 3600000000)) AND (coalesce(quantity > 0 AND unit_price > 0, false))) AS silver_rows,
    count(*) FILTER (WHERE rn = 1 AND NOT (false) AND ((ets IS NULL OR epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ets) > 48 * 3600000000))) AS quarantined,
    count(*) FILTER (WHERE rn = 1 AND NOT (false) AND NOT ((ets IS NULL OR epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ets) > 48 * 3600000000)) AND NOT (coalesce(quantity > 0 AND unit_price > 0, false))) AS rejected,
    count(*) FILTER (WHERE rn = 1 AND (false)) AS filtered
  FROM (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END AS ets, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM pos_bronze) UNION ALL SELECT 'bookings' AS feed, count(*) AS bronze_rows, count(*) FILTER (WHERE rn > 1) AS superseded,
    count(*) FILTER (WHERE rn = 1 AND NOT (false) AND NOT ((ets IS NULL OR epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ets) > 48 * 3600000000)) AND (coalesce(seats_booked BETWEEN 1 AND 10 AND ticket_price > 0, false))) AS silver_rows,
    count(*) FILTER (WHERE rn = 1 AND NOT (false) AND ((ets IS NULL OR epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ets) > 48 * 3600000000))) AS quarantined,
    count(*) FILTER (WHERE rn = 1 AND NOT (false) AND NOT ((ets IS NULL OR epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(ets) > 48 * 3600000000)) AND NOT (coalesce(seats_booked BETWEEN 1 AND 10 AND ticket_price > 0, false))) AS rejected,
    count(*) FILTER (WHERE rn = 1 AND (false)) AS filtered
  FROM (SELECT *, CASE WHEN regexp_full_match(screening_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(screening_time, '(Z|[+-]\d{2}:\d{2})$') THEN screening_time
                                         ELSE screening_time || 'Z' END AS TIMESTAMPTZ)) END AS ets, row_number() OVER (PARTITION BY booking_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM booking_bronze) UNION ALL SELECT 'deliveries' AS feed, count(*) AS bronze_rows, count(*) FILTER (WHERE rn > 1) AS superseded,
    count(*) FILTER (WHERE rn = 1 AND NOT (NOT coalesce(lower(regexp_replace(quality_status, '^\s+|\s+$', '', 'g')) = 'approved', false)) AND NOT (false) AND (coalesce(ets IS NOT NULL AND quantity_received > 0 AND unit_cost > 0, false))) AS silver_rows,
    count(*) FILTER (WHERE rn = 1 AND NOT (NOT coalesce(lower(regexp_replace(quality_status, '^\s+|\s+$', '', 'g')) = 'approved', false)) AND (false)) AS quarantined,
    count(*) FILTER (WHERE rn = 1 AND NOT (NOT coalesce(lower(regexp_replace(quality_status, '^\s+|\s+$', '', 'g')) = 'approved', false)) AND NOT (false) AND NOT (coalesce(ets IS NOT NULL AND quantity_received > 0 AND unit_cost > 0, false))) AS rejected,
    count(*) FILTER (WHERE rn = 1 AND (NOT coalesce(lower(regexp_replace(quality_status, '^\s+|\s+$', '', 'g')) = 'approved', false))) AS filtered
  FROM (SELECT *, CASE WHEN regexp_full_match(shipment_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(shipment_date, '(Z|[+-]\d{2}:\d{2})$') THEN shipment_date
                                         ELSE shipment_date || 'Z' END AS TIMESTAMPTZ)) END AS ets, row_number() OVER (PARTITION BY update_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM delivery_bronze) UNION ALL SELECT 'reviews' AS feed, count(*) AS bronze_rows, count(*) FILTER (WHERE rn > 1) AS superseded,
    count(*) FILTER (WHERE rn = 1 AND NOT (false) AND NOT (false) AND (coalesce(ets IS NOT NULL AND rating BETWEEN 1 AND 5, false))) AS silver_rows,
    count(*) FILTER (WHERE rn = 1 AND NOT (false) AND (false)) AS quarantined,
    count(*) FILTER (WHERE rn = 1 AND NOT (false) AND NOT (false) AND NOT (coalesce(ets IS NOT NULL AND rating BETWEEN 1 AND 5, false))) AS rejected,
    count(*) FILTER (WHERE rn = 1 AND (false)) AS filtered
  FROM (SELECT *, CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(review_date, '(Z|[+-]\d{2}:\d{2})$') THEN review_date
                                         ELSE review_date || 'Z' END AS TIMESTAMPTZ)) END AS ets, row_number() OVER (PARTITION BY review_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM review_bronze)),
t AS (SELECT * FROM f UNION ALL SELECT NULL, sum(bronze_rows), sum(superseded), sum(silver_rows), sum(quarantined), sum(rejected), sum(filtered) FROM f)
SELECT feed, CAST(bronze_rows AS BIGINT) AS bronze_rows, CAST(superseded AS BIGINT) AS superseded, CAST(silver_rows AS BIGINT) AS silver_rows,
  CAST(quarantined AS BIGINT) AS quarantined, CAST(rejected AS BIGINT) AS rejected, CAST(filtered AS BIGINT) AS filtered,
  bronze_rows = superseded + silver_rows + quarantined + rejected + filtered AS balanced FROM t
