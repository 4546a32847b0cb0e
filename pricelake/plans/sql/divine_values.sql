-- divine_values: reference SQL (DuckDB, tables as views, UTC)
WITH w AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '7 days')),
rates AS (
  SELECT league, arg_max_null(chaos_equivalent, (polled_at, payload_id, line_pos)) AS _rate
  FROM currency_lines
  WHERE currency_type_name = 'Divine Orb' AND polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '7 days')
  GROUP BY league)
SELECT w.payload_id, w.line_pos, w.league, w.currency_type_name AS currency_name, w.chaos_equivalent,
  coalesce(r._rate, 1.0) AS rate, CASE WHEN w.chaos_equivalent IS NULL OR coalesce(r._rate, 1.0) <= 0 THEN 0.0
       ELSE (CASE WHEN abs(w.chaos_equivalent / coalesce(r._rate, 1.0)) < 1e15 THEN sign(w.chaos_equivalent / coalesce(r._rate, 1.0)) * floor(abs(w.chaos_equivalent / coalesce(r._rate, 1.0)) * 1e2 + 0.5) / 1e2 ELSE w.chaos_equivalent / coalesce(r._rate, 1.0) END) END AS divine_value
FROM w LEFT JOIN rates r ON w.league = r.league
