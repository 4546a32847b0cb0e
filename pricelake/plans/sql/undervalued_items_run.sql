-- undervalued_items_run: reference SQL (DuckDB, tables as views, UTC)
WITH every_line AS (
  SELECT DISTINCT 'currency' AS feed, payload_id, line_pos, league, polled_at, currency_type_name AS item_name,
    NULL::VARCHAR AS item_variant, NULL::VARCHAR AS item_type, NULL::INT AS links, chaos_equivalent AS price,
    (coalesce(pay.listing_count, 0) + coalesce(receive.listing_count, 0))::BIGINT AS listing_count FROM currency_lines
  UNION ALL SELECT DISTINCT 'card', payload_id, line_pos, league, polled_at, name, NULL, NULL, NULL, chaos_value, listing_count FROM card_lines
  UNION ALL SELECT DISTINCT 'unique', payload_id, line_pos, league, polled_at, name, variant, item_type, links, chaos_value, listing_count
    FROM unique_lines),
lines AS (SELECT * FROM every_line WHERE item_name IS NOT NULL AND price > 0 AND isfinite(price)),
compared AS (
  SELECT *, avg(price) OVER (PARTITION BY feed, league, item_name, item_variant, item_type, links ORDER BY polled_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS earlier
  FROM lines),
gains AS (
  SELECT *, floor((earlier - price) / price * 100 * 1e4 + 0.5) / 1e4 AS gain FROM compared
  WHERE polled_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '2 hours' AND price < earlier)
SELECT league, feed AS opportunity_type,
  row_number() OVER (PARTITION BY league, feed ORDER BY gain DESC, polled_at DESC, payload_id DESC, line_pos DESC)::INT AS rank,
  payload_id, line_pos, item_name, item_variant, price AS current_chaos_value, earlier AS historical_avg_chaos_value,
  gain AS profit_percentage, listing_count, least(listing_count / 50.0, 1) AS confidence_score
FROM gains WHERE gain > 0 QUALIFY rank <= 50
