-- currency_daily_prices: reference SQL (DuckDB, tables as views, UTC)
WITH lines AS (
  SELECT *, polled_at::DATE AS price_date, (polled_at, payload_id, line_pos) AS moment
  FROM (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines)
  WHERE currency_type_name IS NOT NULL AND chaos_equivalent > 0),
days AS (
  SELECT league, currency_type_name AS currency_name, price_date, arg_min(chaos_equivalent, moment) AS open_price,
    max(chaos_equivalent) AS high_price, min(chaos_equivalent) AS low_price, arg_max(chaos_equivalent, moment) AS close_price,
    count(*) AS quotes
  FROM lines GROUP BY ALL)
SELECT *, lag(close_price) OVER w AS previous_close,
  (close_price - lag(close_price) OVER w) / lag(close_price) OVER w * 100 AS change_pct
FROM days WINDOW w AS (PARTITION BY league, currency_name ORDER BY price_date)
