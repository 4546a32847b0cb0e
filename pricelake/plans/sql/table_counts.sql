-- table_counts: reference SQL (DuckDB, tables as views, UTC)
WITH t AS (
  SELECT 'currency' AS table_name, league FROM (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines)
  UNION ALL SELECT 'gems', league FROM (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines)
  UNION ALL SELECT 'cards', league FROM (SELECT DISTINCT ON (payload_id, line_pos) * FROM card_lines)
  UNION ALL SELECT 'uniques', league FROM (SELECT DISTINCT ON (payload_id, line_pos) * FROM unique_lines))
SELECT table_name, 'all' AS scope, count(*) AS n FROM t GROUP BY table_name
UNION ALL
SELECT table_name, 'Ember' AS scope, count(*) FILTER (WHERE league = 'Ember') AS n FROM t GROUP BY table_name
