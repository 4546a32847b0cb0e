-- list_leagues: reference SQL (DuckDB, tables as views, UTC)
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN is_active THEN 0 WHEN NOT is_active THEN 1 ELSE 2 END,
    display_name, league_name) AS INTEGER) AS position,
  league_name, display_name, description, is_active, start_date, end_date
FROM leagues
