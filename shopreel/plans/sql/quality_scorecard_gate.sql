WITH s AS (SELECT 'sales' AS feed,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE transaction_id IS NOT NULL AND transaction_id <> '' AND timestamp IS NOT NULL AND timestamp <> '') * 100.0 / count(*) ELSE 0.0 END AS completeness,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coalesce(quantity > 0 AND unit_price > 0, false)) * 100.0 / count(*) ELSE 0.0 END AS accuracy,
  100.0 - CASE WHEN count(*) > 0 THEN (count(*) - (count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END))) * 100.0 / count(*) ELSE 0.0 END AS consistency,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END) IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) END) <= 48 * 3600000000) * 100.0 / count(*) ELSE 0.0 END AS timeliness
FROM pos_bronze UNION ALL SELECT 'bookings' AS feed,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE booking_id IS NOT NULL AND booking_id <> '' AND screening_time IS NOT NULL AND screening_time <> '') * 100.0 / count(*) ELSE 0.0 END AS completeness,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coalesce(seats_booked BETWEEN 1 AND 10 AND ticket_price > 0, false)) * 100.0 / count(*) ELSE 0.0 END AS accuracy,
  100.0 - CASE WHEN count(*) > 0 THEN (count(*) - (count(DISTINCT booking_id) + max(CASE WHEN booking_id IS NULL THEN 1 ELSE 0 END))) * 100.0 / count(*) ELSE 0.0 END AS consistency,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (CASE WHEN regexp_full_match(screening_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(screening_time, '(Z|[+-]\d{2}:\d{2})$') THEN screening_time
                                         ELSE screening_time || 'Z' END AS TIMESTAMPTZ)) END) IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(CASE WHEN regexp_full_match(screening_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(screening_time, '(Z|[+-]\d{2}:\d{2})$') THEN screening_time
                                         ELSE screening_time || 'Z' END AS TIMESTAMPTZ)) END) <= 48 * 3600000000) * 100.0 / count(*) ELSE 0.0 END AS timeliness
FROM booking_bronze UNION ALL SELECT 'deliveries' AS feed,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE update_id IS NOT NULL AND update_id <> '' AND shipment_date IS NOT NULL AND shipment_date <> '') * 100.0 / count(*) ELSE 0.0 END AS completeness,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coalesce(quantity_received > 0 AND unit_cost > 0, false)) * 100.0 / count(*) ELSE 0.0 END AS accuracy,
  100.0 - CASE WHEN count(*) > 0 THEN (count(*) - (count(DISTINCT update_id) + max(CASE WHEN update_id IS NULL THEN 1 ELSE 0 END))) * 100.0 / count(*) ELSE 0.0 END AS consistency,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (CASE WHEN regexp_full_match(shipment_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(shipment_date, '(Z|[+-]\d{2}:\d{2})$') THEN shipment_date
                                         ELSE shipment_date || 'Z' END AS TIMESTAMPTZ)) END) IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(CASE WHEN regexp_full_match(shipment_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(shipment_date, '(Z|[+-]\d{2}:\d{2})$') THEN shipment_date
                                         ELSE shipment_date || 'Z' END AS TIMESTAMPTZ)) END) <= 48 * 3600000000) * 100.0 / count(*) ELSE 0.0 END AS timeliness
FROM delivery_bronze UNION ALL SELECT 'reviews' AS feed,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE review_id IS NOT NULL AND review_id <> '' AND review_date IS NOT NULL AND review_date <> '') * 100.0 / count(*) ELSE 0.0 END AS completeness,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coalesce(rating BETWEEN 1 AND 5, false)) * 100.0 / count(*) ELSE 0.0 END AS accuracy,
  100.0 - CASE WHEN count(*) > 0 THEN (count(*) - (count(DISTINCT review_id) + max(CASE WHEN review_id IS NULL THEN 1 ELSE 0 END))) * 100.0 / count(*) ELSE 0.0 END AS consistency,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(review_date, '(Z|[+-]\d{2}:\d{2})$') THEN review_date
                                         ELSE review_date || 'Z' END AS TIMESTAMPTZ)) END) IS NOT NULL AND epoch_us(timezone('UTC', ingestion_timestamp)) - epoch_us(CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(review_date, '(Z|[+-]\d{2}:\d{2})$') THEN review_date
                                         ELSE review_date || 'Z' END AS TIMESTAMPTZ)) END) <= 48 * 3600000000) * 100.0 / count(*) ELSE 0.0 END AS timeliness
FROM review_bronze),
r AS (SELECT feed, CAST(round(CAST(CAST(completeness AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS completeness, CAST(round(CAST(CAST(accuracy AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS accuracy, CAST(round(CAST(CAST(consistency AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS consistency,
        CAST(round(CAST(CAST(timeliness AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS timeliness, CAST(round(CAST(CAST((completeness + accuracy + consistency + timeliness) / 4 AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS overall FROM s),
f AS (SELECT *, list_sort(list_filter(['completeness', 'accuracy', 'consistency', 'timeliness'],
        lambda m: CASE m WHEN 'completeness' THEN completeness WHEN 'accuracy' THEN accuracy WHEN 'consistency' THEN consistency
                    ELSE timeliness END < 95)) AS failing FROM r)
SELECT feed, completeness, accuracy, consistency, timeliness, overall, failing,
  CASE WHEN len(failing) > 0 THEN 'warning' ELSE 'passed' END AS status FROM f
