-- currency_enrichment: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines),
dw AS (
  SELECT payload_id, name, arg_max_null(currency_id, pos) AS currency_id, arg_max_null(icon, pos) AS icon_url,
    arg_max_null(trade_id, pos) AS trade_id
  FROM (SELECT DISTINCT ON (payload_id, pos) * FROM currency_detail_lines) WHERE name IS NOT NULL
  GROUP BY payload_id, name)
SELECT cl.payload_id, cl.line_pos, cl.currency_type_name AS currency_name, dw.currency_id, dw.icon_url, dw.trade_id
FROM cl LEFT JOIN dw ON cl.payload_id = dw.payload_id AND cl.currency_type_name = dw.name
