-- divine_rate_history: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE currency_type_name = 'Divine Orb' AND polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '7 days'))
SELECT league, CAST(row_number() OVER (PARTITION BY league ORDER BY polled_at DESC, payload_id DESC, line_pos DESC) AS INTEGER) AS rn,
  payload_id, line_pos, chaos_equivalent AS chaos_value, polled_at AS extracted_at
FROM cl
