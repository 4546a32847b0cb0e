-- duplicate_gem_names: reference SQL (DuckDB, tables as views, UTC)
WITH c AS (SELECT name, count(*) AS n FROM gem_lines WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS rank, name, n
FROM c ORDER BY rank LIMIT 10
