-- column_profile: reference SQL (DuckDB, tables as views, UTC)
WITH l AS (
  SELECT 'league' AS column_name, league AS value FROM currency_lines
  UNION ALL SELECT 'currency_type_name', currency_type_name FROM currency_lines
  UNION ALL SELECT 'details_id', details_id FROM currency_lines
  UNION ALL SELECT 'low_confidence', CAST(low_confidence AS VARCHAR) FROM currency_lines
  UNION ALL SELECT 'count', CAST("count" AS VARCHAR) FROM currency_lines),
c AS (SELECT column_name, value, count(*) AS rows_ FROM l GROUP BY column_name, value),
pc AS (SELECT column_name, sum(rows_) AS all_, count(value) AS n_distinct,
         coalesce(sum(CASE WHEN value IS NULL THEN rows_ END), 0) AS nulls_ FROM c GROUP BY column_name),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows_ DESC, value) AS rank FROM c WHERE value IS NOT NULL)
SELECT r.column_name, CAST(rank AS INTEGER) AS rank, value, rows_ / all_ AS frequency, n_distinct,
  nulls_ / all_ AS null_frac
FROM r JOIN pc ON r.column_name = pc.column_name WHERE rank <= 5
