-- comprehensive_currency: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines),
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
dw AS (
  SELECT payload_id, name, arg_max_null(currency_id, pos) AS currency_id, arg_max_null(icon, pos) AS icon_url,
    arg_max_null(trade_id, pos) AS trade_id
  FROM (SELECT DISTINCT ON (payload_id, pos) * FROM currency_detail_lines) WHERE name IS NOT NULL
  GROUP BY payload_id, name)
SELECT CAST(row_number() OVER (ORDER BY cp.polled_at DESC, chaos_equivalent DESC NULLS FIRST, cp.payload_id DESC, cp.line_pos DESC) AS BIGINT) AS position,
  cp.payload_id, cp.line_pos, league, cp.polled_at AS extracted_at, currency_type_name AS currency_name, chaos_equivalent,
  dw.trade_id, chaos_buy_price, chaos_sell_price, price_gap_percentage,
  CAST(greatest(coalesce(pay.data_point_count, 0), coalesce(receive.data_point_count, 0)) AS INTEGER) AS data_point_count,
  total_listing_count, CASE WHEN pay_spark_line.data IS NULL OR len(pay_spark_line.data) = 0 OR len(list_filter(pay_spark_line.data, lambda x: x IS NULL)) > 0 THEN 0.0 ELSE sqrt(list_reduce(list_prepend(0.0, list_transform(pay_spark_line.data, lambda x: (x - (list_reduce(list_prepend(0.0, pay_spark_line.data), lambda a, x: a + x) / len(pay_spark_line.data))) * (x - (list_reduce(list_prepend(0.0, pay_spark_line.data), lambda a, x: a + x) / len(pay_spark_line.data))))), lambda a, x: a + x) / len(pay_spark_line.data)) END AS pay_volatility, CASE WHEN receive_spark_line.data IS NULL OR len(receive_spark_line.data) = 0 OR len(list_filter(receive_spark_line.data, lambda x: x IS NULL)) > 0 THEN 0.0 ELSE sqrt(list_reduce(list_prepend(0.0, list_transform(receive_spark_line.data, lambda x: (x - (list_reduce(list_prepend(0.0, receive_spark_line.data), lambda a, x: a + x) / len(receive_spark_line.data))) * (x - (list_reduce(list_prepend(0.0, receive_spark_line.data), lambda a, x: a + x) / len(receive_spark_line.data))))), lambda a, x: a + x) / len(receive_spark_line.data)) END AS receive_volatility,
  (coalesce(pay_spark_line.total_change, 0.0) + coalesce(receive_spark_line.total_change, 0.0)) / 2.0 AS average_price_change
FROM cp LEFT JOIN dw ON cp.payload_id = dw.payload_id AND cp.currency_type_name = dw.name
