-- stream_price_alerts: reference SQL (DuckDB, tables as views, UTC)
WITH lines AS (
  SELECT DISTINCT 'currency' AS feed, payload_id, line_pos, league, polled_at, currency_type_name AS item_name,
    NULL::VARCHAR AS item_variant, NULL::VARCHAR AS item_type, NULL::INT AS links, chaos_equivalent AS price FROM currency_lines
  UNION ALL SELECT DISTINCT 'gem', payload_id, line_pos, league, polled_at, name, variant, NULL, NULL, chaos_value FROM gem_lines
  UNION ALL SELECT DISTINCT 'card', payload_id, line_pos, league, polled_at, name, NULL, NULL, NULL, chaos_value FROM card_lines
  UNION ALL SELECT DISTINCT 'unique', payload_id, line_pos, league, polled_at, name, variant, item_type, links, chaos_value FROM unique_lines),
compared AS (
  SELECT *, max({'at': polled_at, 'payload': payload_id, 'pos': line_pos, 'price': price}) OVER (
    PARTITION BY feed, league, item_name, item_variant, item_type, links ORDER BY polled_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS previous
  FROM lines WHERE item_name IS NOT NULL AND price > 0 AND isfinite(price)),
changes AS (
  SELECT *, (price - previous.price) / previous.price * 100 AS change FROM compared WHERE previous IS NOT NULL)
SELECT feed, payload_id, line_pos, league, item_name, item_variant, polled_at, price, previous.at AS previous_polled_at,
  previous.price AS previous_price, sign(change) * floor(abs(change) * 1e4 + 0.5) / 1e4 AS change_pct
FROM changes WHERE floor(abs(change) * 1e4 + 0.5) / 1e4 >= 20
