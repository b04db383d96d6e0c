WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM pos_bronze) WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM booking_bronze) WHERE rn = 1),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY ingestion_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM delivery_bronze) WHERE rn = 1),
ps AS (SELECT count(*) AS n, sum(coalesce(quantity, 0) * coalesce(round(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 0)) AS rev FROM p),
tp AS (SELECT coalesce(product_name, 'Unknown') AS product_name, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units FROM p GROUP BY 1),
tpl AS (SELECT list(struct_pack(product_name := product_name, units := units) ORDER BY units DESC, product_name)[1:5] AS top FROM tp),
cs AS (SELECT count(*) AS n, CAST(sum(coalesce(seats_booked, 0)) AS BIGINT) AS seats,
         sum(coalesce(seats_booked, 0) * coalesce(round(CAST(CAST(ticket_price AS VARCHAR) AS DECIMAL(38, 10)), 2), 0)) AS rev FROM c),
tt AS (SELECT coalesce(anime_title, 'Unknown') AS anime_title, CAST(sum(coalesce(seats_booked, 0)) AS BIGINT) AS seats FROM c GROUP BY 1),
ttl AS (SELECT list(struct_pack(anime_title := anime_title, seats := seats) ORDER BY seats DESC, anime_title)[1:5] AS top FROM tt),
ds AS (SELECT count(*) AS n, CAST(sum(coalesce(quantity_received, 0)) AS BIGINT) AS items,
         sum(coalesce(quantity_received, 0) * coalesce(round(CAST(CAST(unit_cost AS VARCHAR) AS DECIMAL(38, 10)), 2), 0)) AS val FROM d)
SELECT TIMESTAMP '2025-07-03 00:00:00' AS generated_at, ps.n AS pos_records, cs.n AS cinema_records, ds.n AS inventory_records,
  CAST(round(ps.rev, 2) AS DOUBLE) AS total_revenue, CAST(round(CAST(CAST(ps.rev / ps.n AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS average_transaction_value, tpl.top AS top_products,
  cs.seats AS total_tickets_sold, CAST(round(cs.rev, 2) AS DOUBLE) AS total_cinema_revenue,
  CASE WHEN cs.seats > 0 THEN CAST(round(CAST(CAST(cs.rev / cs.seats AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS average_ticket_price, ttl.top AS top_titles,
  CAST(round(ds.val, 2) AS DOUBLE) AS total_inventory_value, ds.items AS total_items_received,
  CASE WHEN ds.items > 0 THEN CAST(round(CAST(CAST(ds.val / ds.items AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) ELSE 0.0 END AS average_unit_cost
FROM ps, tpl, cs, ttl, ds
