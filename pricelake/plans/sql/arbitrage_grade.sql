-- arbitrage_grade: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE currency_type_name IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY currency_type_name ORDER BY polled_at DESC, payload_id DESC, line_pos DESC) AS _rn FROM cl),
lt AS (SELECT * FROM o WHERE _rn = 1),
cp0 AS (
  SELECT *,
    coalesce(pay.value, 0.0) AS buy_price,
    coalesce(receive.value, 0.0) AS sell_price,
    CASE WHEN pay.get_currency_id = 22 THEN (CASE WHEN coalesce(pay.value, 0.0) > 0 THEN 1.0 / coalesce(pay.value, 0.0) ELSE 0.0 END) WHEN pay.pay_currency_id = 22 THEN coalesce(pay.value, 0.0) ELSE 0.0 END AS _cb,
    CASE WHEN receive.get_currency_id = 22 THEN (CASE WHEN coalesce(receive.value, 0.0) > 0 THEN 1.0 / coalesce(receive.value, 0.0) ELSE 0.0 END) WHEN receive.pay_currency_id = 22 THEN coalesce(receive.value, 0.0) ELSE 0.0 END AS _cs,
    CAST(coalesce(pay.listing_count, 0) AS BIGINT) + CAST(coalesce(receive.listing_count, 0) AS BIGINT) AS total_listing_count
  FROM lt),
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
SELECT currency_type_name AS currency_name, league, price_gap_percentage, total_listing_count AS listings,
  CASE WHEN price_gap_percentage > 10 AND total_listing_count > 50 THEN 'HIGH'
       WHEN price_gap_percentage > 5 AND total_listing_count > 20 THEN 'MEDIUM'
       WHEN price_gap_percentage > 2 AND total_listing_count > 10 THEN 'LOW' ELSE 'NONE' END AS grade
FROM cp WHERE price_gap_percentage > 0
ORDER BY price_gap_percentage DESC, currency_name
