-- league_age_prices: reference SQL (DuckDB, tables as views, UTC)
WITH lines AS (
  SELECT DISTINCT 'currency' AS feed, payload_id, line_pos, league, polled_at, currency_type_name AS item_name,
    NULL::VARCHAR AS item_variant, NULL::VARCHAR AS item_type, NULL::INT AS links, chaos_equivalent AS price FROM currency_lines
  UNION ALL SELECT DISTINCT 'gem', payload_id, line_pos, league, polled_at, name, variant, NULL, NULL, chaos_value FROM gem_lines
  UNION ALL SELECT DISTINCT 'card', payload_id, line_pos, league, polled_at, name, NULL, NULL, NULL, chaos_value FROM card_lines
  UNION ALL SELECT DISTINCT 'unique', payload_id, line_pos, league, polled_at, name, variant, item_type, links, chaos_value FROM unique_lines),
prices AS (
  SELECT feed, item_name, item_variant, item_type, links, l.league, polled_at::DATE - start_date AS league_day, avg(price) AS price
  FROM lines l JOIN leagues g ON g.league_name = l.league
  WHERE item_name IS NOT NULL AND price > 0 AND isfinite(price) AND polled_at::DATE >= start_date
  GROUP BY ALL)
SELECT feed, item_name, item_variant, item_type, links, league_day, count(*) AS leagues, median(price) AS median_price,
  min(price) AS lowest_price, max(price) AS highest_price
FROM prices GROUP BY ALL
