-- gem_page_stats: reference SQL (DuckDB, tables as views, UTC)
WITH gl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines WHERE league = 'Ember' AND polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '7 days')),
o AS (SELECT row_number() OVER (ORDER BY chaos_value DESC NULLS FIRST, polled_at DESC, payload_id DESC, line_pos DESC) AS position, * FROM gl),
p AS (SELECT * FROM o WHERE position <= 50)
SELECT arg_min_null(name, position) AS top_name, arg_min_null(chaos_value, position) AS top_value, count(*) AS page_rows,
  count(*) FILTER (WHERE coalesce(corrupted, false)) AS corrupted_count,
  count(*) FILTER (WHERE coalesce(low_confidence, false)) AS low_confidence_count
FROM p
