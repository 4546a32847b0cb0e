-- league_seed: reference SQL (DuckDB, tables as views, UTC)
WITH seeds AS (
  SELECT DISTINCT league AS league_name FROM (
    SELECT league FROM currency_lines UNION ALL SELECT league FROM gem_lines
    UNION ALL SELECT league FROM card_lines UNION ALL SELECT league FROM unique_lines))
SELECT league_name, display_name, description, is_active, start_date, end_date, created_at, updated_at FROM leagues
UNION ALL
SELECT league_name, league_name, CAST(NULL AS VARCHAR), true, CAST(NULL AS DATE), CAST(NULL AS DATE), TIMESTAMPTZ '2026-06-30 00:00:00+00', TIMESTAMPTZ '2026-06-30 00:00:00+00'
FROM seeds WHERE league_name NOT IN (SELECT league_name FROM leagues)
