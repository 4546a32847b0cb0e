-- card_summary: reference SQL (DuckDB, tables as views, UTC)
WITH k AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM card_lines)
SELECT count(*) AS total_cards, count(*) FILTER (WHERE chaos_value > 50) AS high_value_count,
  arg_max_null(name, (chaos_value, polled_at, payload_id, line_pos)) FILTER (WHERE chaos_value IS NOT NULL) AS most_expensive,
  arg_max_null(name, (listing_count, polled_at, payload_id, line_pos)) FILTER (WHERE listing_count IS NOT NULL) AS most_liquid
FROM k
