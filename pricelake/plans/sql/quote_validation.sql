-- quote_validation: reference SQL (DuckDB, tables as views, UTC)
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY payload_id, line_pos) AS occurrence FROM currency_lines),
cp0 AS (
  SELECT *,
    coalesce(pay.value, 0.0) AS buy_price,
    coalesce(receive.value, 0.0) AS sell_price,
    CASE WHEN pay.get_currency_id = 22 THEN (CASE WHEN coalesce(pay.value, 0.0) > 0 THEN 1.0 / coalesce(pay.value, 0.0) ELSE 0.0 END) WHEN pay.pay_currency_id = 22 THEN coalesce(pay.value, 0.0) ELSE 0.0 END AS _cb,
    CASE WHEN receive.get_currency_id = 22 THEN (CASE WHEN coalesce(receive.value, 0.0) > 0 THEN 1.0 / coalesce(receive.value, 0.0) ELSE 0.0 END) WHEN receive.pay_currency_id = 22 THEN coalesce(receive.value, 0.0) ELSE 0.0 END AS _cs,
    CAST(coalesce(pay.listing_count, 0) AS BIGINT) + CAST(coalesce(receive.listing_count, 0) AS BIGINT) AS total_listing_count
  FROM n),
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
SELECT payload_id, line_pos, CAST(occurrence AS INTEGER) AS occurrence, currency_type_name AS currency_name,
  CASE WHEN currency_type_name IS NULL OR trim(currency_type_name) = '' THEN 'missing_name'
       WHEN length(currency_type_name) > 100 THEN 'name_too_long'
       WHEN abs(buy_price) >= 1e7 OR abs(sell_price) >= 1e7 OR abs(chaos_buy_price) >= 1e7 OR abs(chaos_sell_price) >= 1e7
         THEN 'price_out_of_range'
       WHEN occurrence > 1 THEN 'duplicate' END AS reject_reason
FROM cp
