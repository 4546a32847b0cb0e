-- price_trends_24h: reference SQL (DuckDB, tables as views, UTC)
WITH c AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '24 hours')),
g AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '24 hours')),
u AS (SELECT 'currency' AS item_class, currency_type_name AS name, chaos_equivalent AS price FROM c
      UNION ALL SELECT 'gem', name, chaos_value FROM g)
SELECT item_class, name, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
  count(*) AS data_points
FROM u GROUP BY item_class, name
