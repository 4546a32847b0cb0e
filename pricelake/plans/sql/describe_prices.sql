-- describe_prices: reference SQL (DuckDB, tables as views, UTC)
WITH l AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines),
v AS (
  SELECT 'chaos_equivalent' AS column_name, CAST(chaos_equivalent AS DOUBLE) AS v FROM l
  UNION ALL SELECT 'pay_value', CAST(pay.value AS DOUBLE) FROM l
  UNION ALL SELECT 'receive_value', CAST(receive.value AS DOUBLE) FROM l
  UNION ALL SELECT 'pay_listing_count', CAST(pay.listing_count AS DOUBLE) FROM l
  UNION ALL SELECT 'receive_listing_count', CAST(receive.listing_count AS DOUBLE) FROM l
  UNION ALL SELECT 'count', CAST("count" AS DOUBLE) FROM l)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM v GROUP BY column_name
