-- latest_gem_prices: reference SQL (DuckDB, tables as views, UTC)
WITH gl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines),
o AS (SELECT *, row_number() OVER (PARTITION BY name, gem_level, gem_quality, variant ORDER BY polled_at DESC, payload_id DESC, line_pos DESC) AS _rn FROM gl)
SELECT name, gem_level, gem_quality, variant, league, corrupted, chaos_value, divine_value, listing_count,
  polled_at AS extracted_at
FROM o WHERE _rn = 1
