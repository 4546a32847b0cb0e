-- sparkline_metrics: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines),
s AS (
  SELECT payload_id, line_pos,
    CASE WHEN pay_spark_line.data IS NULL OR len(pay_spark_line.data) = 0 OR len(list_filter(pay_spark_line.data, lambda x: x IS NULL)) > 0 THEN 0.0 ELSE sqrt(list_reduce(list_prepend(0.0, list_transform(pay_spark_line.data, lambda x: (x - (list_reduce(list_prepend(0.0, pay_spark_line.data), lambda a, x: a + x) / len(pay_spark_line.data))) * (x - (list_reduce(list_prepend(0.0, pay_spark_line.data), lambda a, x: a + x) / len(pay_spark_line.data))))), lambda a, x: a + x) / len(pay_spark_line.data)) END AS pay_volatility,
    CASE WHEN receive_spark_line.data IS NULL OR len(receive_spark_line.data) = 0 OR len(list_filter(receive_spark_line.data, lambda x: x IS NULL)) > 0 THEN 0.0 ELSE sqrt(list_reduce(list_prepend(0.0, list_transform(receive_spark_line.data, lambda x: (x - (list_reduce(list_prepend(0.0, receive_spark_line.data), lambda a, x: a + x) / len(receive_spark_line.data))) * (x - (list_reduce(list_prepend(0.0, receive_spark_line.data), lambda a, x: a + x) / len(receive_spark_line.data))))), lambda a, x: a + x) / len(receive_spark_line.data)) END AS receive_volatility,
    coalesce(pay_spark_line.total_change, 0.0) AS total_change_pay,
    coalesce(receive_spark_line.total_change, 0.0) AS total_change_receive,
    coalesce(low_confidence_pay_spark_line.total_change, 0.0) AS total_change_low_confidence_pay,
    coalesce(low_confidence_receive_spark_line.total_change, 0.0) AS total_change_low_confidence_receive
  FROM cl)
SELECT *, (total_change_pay + total_change_receive) / 2.0 AS average_price_change FROM s
