-- daily_market_summary: reference SQL (DuckDB, tables as views, UTC)
WITH lines AS (
  SELECT DISTINCT ON (payload_id, line_pos) 'currency' AS feed, payload_id, line_pos, league, polled_at, currency_type_name AS name,
    chaos_equivalent AS price, coalesce(pay.listing_count, 0) + coalesce(receive.listing_count, 0) AS listings FROM currency_lines
  UNION ALL SELECT DISTINCT ON (payload_id, line_pos) 'gem', payload_id, line_pos, league, polled_at, name, chaos_value, coalesce(listing_count, 0) FROM gem_lines
  UNION ALL SELECT DISTINCT ON (payload_id, line_pos) 'card', payload_id, line_pos, league, polled_at, name, chaos_value, coalesce(listing_count, 0) FROM card_lines
  UNION ALL SELECT DISTINCT ON (payload_id, line_pos) 'unique', payload_id, line_pos, league, polled_at, name, chaos_value, coalesce(listing_count, 0) FROM unique_lines),
ranked AS (
  SELECT *, polled_at::DATE AS summary_date, row_number() OVER (PARTITION BY feed, league, polled_at::DATE
    ORDER BY listings DESC, polled_at DESC, payload_id DESC, line_pos DESC) AS place
  FROM lines WHERE price > 0)
SELECT league, summary_date, count(*) FILTER (feed = 'currency') AS total_currencies, count(*) FILTER (feed = 'gem') AS total_gems,
  count(*) FILTER (feed = 'card') AS total_cards, count(*) FILTER (feed = 'unique') AS total_unique_items,
  avg(price) FILTER (feed = 'currency') AS avg_currency_chaos_value, avg(price) FILTER (feed = 'gem') AS avg_gem_chaos_value,
  avg(price) FILTER (feed = 'card') AS avg_card_chaos_value, avg(price) FILTER (feed = 'unique') AS avg_unique_chaos_value,
  count(*) FILTER (feed = 'currency' AND price > 100) AS high_value_currencies,
  count(*) FILTER (feed = 'card' AND price > 50) AS high_value_cards,
  max(name) FILTER (feed = 'currency' AND place = 1) AS most_liquid_currency,
  max(name) FILTER (feed = 'gem' AND place = 1) AS most_liquid_gem, max(name) FILTER (feed = 'card' AND place = 1) AS most_liquid_card
FROM ranked GROUP BY league, summary_date
