-- card_search: reference SQL (DuckDB, tables as views, UTC)
WITH k AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM card_lines WHERE league = 'Ember' AND polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '7 days') AND lower(name) LIKE '%' || lower('the') || '%')
SELECT CAST(row_number() OVER (ORDER BY chaos_value DESC NULLS FIRST, polled_at DESC, payload_id DESC, line_pos DESC) AS INTEGER) AS rank,
  payload_id, line_pos, name AS card_name, chaos_value, stack_size, listing_count, polled_at AS extracted_at
FROM k ORDER BY rank LIMIT 100
