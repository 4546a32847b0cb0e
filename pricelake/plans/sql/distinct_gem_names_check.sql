-- distinct_gem_names_check: reference SQL (DuckDB, tables as views, UTC)
SELECT count(*) AS total_rows, count(DISTINCT name) AS distinct_names
FROM gem_lines WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '1 day')
