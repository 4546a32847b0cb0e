-- currency_page: reference SQL (DuckDB, tables as views, UTC)
WITH w AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE league = 'Ember' AND polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '7 days')),
rates AS (
  SELECT league, arg_max_null(chaos_equivalent, (polled_at, payload_id, line_pos)) AS _rate
  FROM currency_lines
  WHERE currency_type_name = 'Divine Orb' AND polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '7 days')
  GROUP BY league),
n AS (SELECT count(*) AS total_rows FROM w),
o AS (SELECT CAST(row_number() OVER (ORDER BY chaos_equivalent DESC NULLS FIRST, polled_at DESC, payload_id DESC, line_pos DESC) AS BIGINT) AS position, * FROM w)
SELECT w.position, w.payload_id, w.line_pos, w.currency_type_name AS currency_name, w.chaos_equivalent AS chaos_value,
  CASE WHEN w.chaos_equivalent IS NULL OR coalesce(r._rate, 1.0) <= 0 THEN 0.0
       ELSE (CASE WHEN abs(w.chaos_equivalent / coalesce(r._rate, 1.0)) < 1e15 THEN sign(w.chaos_equivalent / coalesce(r._rate, 1.0)) * floor(abs(w.chaos_equivalent / coalesce(r._rate, 1.0)) * 1e2 + 0.5) / 1e2 ELSE w.chaos_equivalent / coalesce(r._rate, 1.0) END) END AS divine_value, w.polled_at AS extracted_at, n.total_rows,
  CAST(ceil(n.total_rows / 50.0) AS BIGINT) AS total_pages, true AS has_previous,
  2 < CAST(ceil(n.total_rows / 50.0) AS BIGINT) AS has_next
FROM o w LEFT JOIN rates r ON w.league = r.league CROSS JOIN n
WHERE w.position BETWEEN 51 AND 100
