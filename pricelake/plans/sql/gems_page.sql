-- gems_page: reference SQL (DuckDB, tables as views, UTC)
WITH gl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines WHERE league = 'Ember' AND polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '7 days')),
n AS (SELECT count(*) AS total_rows FROM gl),
o AS (SELECT CAST(row_number() OVER (ORDER BY chaos_value DESC NULLS FIRST, polled_at DESC, payload_id DESC, line_pos DESC) AS BIGINT) AS position, * FROM gl)
SELECT position, payload_id, line_pos, name, variant, gem_level, gem_quality, corrupted, low_confidence, chaos_value,
  n.total_rows, CAST(ceil(n.total_rows / 50.0) AS BIGINT) AS total_pages
FROM o, n WHERE position <= 50
