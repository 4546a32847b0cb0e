-- league_delete_guarded: reference SQL (DuckDB, tables as views, UTC)
WITH seeds AS (
  SELECT DISTINCT league AS league_name FROM (
    SELECT league FROM currency_lines UNION ALL SELECT league FROM gem_lines
    UNION ALL SELECT league FROM card_lines UNION ALL SELECT league FROM unique_lines)),
removable AS (
  SELECT DISTINCT league_name FROM league_changes
  WHERE action = 'delete' AND league_name IN (SELECT league_name FROM leagues)
    AND league_name NOT IN (SELECT league_name FROM seeds))
SELECT league_name, display_name, is_active FROM leagues
WHERE league_name NOT IN (SELECT league_name FROM removable)
