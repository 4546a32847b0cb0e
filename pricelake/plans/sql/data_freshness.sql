-- data_freshness: reference SQL (DuckDB, tables as views, UTC)
WITH per AS (
  SELECT 'currency' AS source, league, max(polled_at) AS latest FROM currency_lines GROUP BY league
  UNION ALL SELECT 'gems', league, max(polled_at) FROM gem_lines GROUP BY league
  UNION ALL SELECT 'cards', league, max(polled_at) FROM card_lines GROUP BY league),
per2 AS (SELECT * FROM per UNION ALL SELECT 'overall', league, max(latest) FROM per GROUP BY league),
per3 AS (SELECT * FROM per2 UNION ALL SELECT source, '*', max(latest) FROM per2 GROUP BY source),
leagues_ AS (SELECT DISTINCT league FROM per3),
grid AS (SELECT s.source, l.league FROM leagues_ l, (VALUES ('currency'), ('gems'), ('cards'), ('overall')) s(source))
SELECT g.source, g.league, p.latest,
  coalesce(strftime(p.latest AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'Never') AS latest_text
FROM grid g LEFT JOIN per3 p ON g.source = p.source AND g.league = p.league
