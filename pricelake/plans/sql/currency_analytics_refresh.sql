-- currency_analytics_refresh: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '2 hours')),
cp0 AS (
  SELECT *,
    coalesce(pay.value, 0.0) AS buy_price,
    coalesce(receive.value, 0.0) AS sell_price,
    CASE WHEN pay.get_currency_id = 22 THEN (CASE WHEN coalesce(pay.value, 0.0) > 0 THEN 1.0 / coalesce(pay.value, 0.0) ELSE 0.0 END) WHEN pay.pay_currency_id = 22 THEN coalesce(pay.value, 0.0) ELSE 0.0 END AS _cb,
    CASE WHEN receive.get_currency_id = 22 THEN (CASE WHEN coalesce(receive.value, 0.0) > 0 THEN 1.0 / coalesce(receive.value, 0.0) ELSE 0.0 END) WHEN receive.pay_currency_id = 22 THEN coalesce(receive.value, 0.0) ELSE 0.0 END AS _cs,
    CAST(coalesce(pay.listing_count, 0) AS BIGINT) + CAST(coalesce(receive.listing_count, 0) AS BIGINT) AS total_listing_count
  FROM cl),
cp1 AS (
  SELECT *,
    CASE WHEN _cb = 0 AND _cs = 0 THEN coalesce(chaos_equivalent, 0.0) ELSE _cb END AS chaos_buy_price,
    CASE WHEN _cb = 0 AND _cs = 0 THEN coalesce(chaos_equivalent, 0.0) ELSE _cs END AS chaos_sell_price
  FROM cp0),
cp AS (
  SELECT *,
    CASE WHEN chaos_buy_price > 0 AND chaos_sell_price > 0 THEN abs(chaos_sell_price - chaos_buy_price) ELSE 0.0 END AS price_gap_absolute,
    CASE WHEN chaos_buy_price > 0 AND chaos_sell_price > 0
         THEN abs(chaos_sell_price - chaos_buy_price) / ((chaos_buy_price + chaos_sell_price) / 2.0) * 100.0
         ELSE 0.0 END AS price_gap_percentage
  FROM cp1),
an AS (
  SELECT *, currency_type_name AS currency_name, polled_at AS extracted_at,
    CAST(coalesce(pay.count, 0) AS BIGINT) + CAST(coalesce(receive.count, 0) AS BIGINT) AS market_depth_score,
    CASE WHEN total_listing_count > 0 AND buy_price > 0 THEN ln(1.0 + total_listing_count) * buy_price ELSE 0.0 END AS liquidity_score,
    CASE WHEN price_gap_percentage > 0 THEN least(price_gap_percentage / 100.0, 2.0) ELSE 0.0 END AS volatility_index
  FROM cp)
SELECT payload_id, line_pos, league, currency_name, extracted_at,
  try_cast(regexp_replace(coalesce(nullif(pay.sample_time_utc, ''), nullif(receive.sample_time_utc, '')), '(\.[0-9][0-9][0-9][0-9][0-9][0-9])[0-9]+', '\1') AS TIMESTAMPTZ) AS sample_time_utc,
  buy_price, sell_price, chaos_buy_price, chaos_sell_price, price_gap_percentage, total_listing_count,
  market_depth_score, liquidity_score, volatility_index
FROM an
