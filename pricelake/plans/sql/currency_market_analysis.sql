-- currency_market_analysis: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '7 days')),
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
  FROM cp1)
SELECT payload_id, line_pos, league, currency_type_name AS currency_name, polled_at AS extracted_at, chaos_buy_price,
  CAST(pay.count AS BIGINT) + CAST(receive.count AS BIGINT) AS total_volume,
  CAST(pay.listing_count AS BIGINT) + CAST(receive.listing_count AS BIGINT) AS total_listings,
  CASE WHEN low_confidence THEN 'Low'
       WHEN greatest(pay.data_point_count, receive.data_point_count) < 5 THEN 'Medium' ELSE 'High' END AS confidence_level,
  CASE WHEN chaos_buy_price > 1000 THEN 'High Value' WHEN chaos_buy_price > 100 THEN 'Medium Value'
       WHEN chaos_buy_price > 10 THEN 'Low Value' ELSE 'Micro Value' END AS price_category
FROM cp
