-- currency_chart: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE league = 'Ember' AND polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '1 day') AND chaos_equivalent > 0)
SELECT CAST(row_number() OVER (ORDER BY chaos_equivalent DESC, polled_at DESC, payload_id DESC, line_pos DESC) AS INTEGER) AS rank,
  payload_id, line_pos, currency_type_name AS currency_name, chaos_equivalent AS chaos_value
FROM cl ORDER BY rank LIMIT 20
