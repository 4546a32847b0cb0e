-- currency_resolution: reference SQL (DuckDB, tables as views, UTC)
WITH rl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines),
det AS (SELECT DISTINCT ON (payload_id, pos) * FROM currency_detail_lines),
ln_ AS (
  SELECT payload_id, line_pos, currency_type_name, get_currency_id, details_id,
    CASE WHEN currency_type_name IS NOT NULL THEN 'name' WHEN get_currency_id IS NOT NULL THEN 'id'
         WHEN details_id IS NOT NULL THEN 'slug' END AS rule
  FROM rl),
cand AS (
  SELECT l.payload_id, l.line_pos, l.rule, d.name, d.currency_id, d.pos
  FROM ln_ l JOIN det d ON l.payload_id = d.payload_id
   AND ((l.rule = 'name' AND d.name = l.currency_type_name)
     OR (l.rule = 'id' AND d.currency_id = l.get_currency_id)
     OR (l.rule = 'slug' AND (d.trade_id = l.details_id OR replace(lower(d.name), ' ', '-') = l.details_id)))),
res AS (
  SELECT payload_id, line_pos, rule,
    arg_max_null(name, CASE WHEN rule = 'name' THEN pos ELSE -pos END) AS currency_name,
    arg_max_null(currency_id, CASE WHEN rule = 'name' THEN pos ELSE -pos END) AS currency_id
  FROM cand GROUP BY payload_id, line_pos, rule)
SELECT payload_id, line_pos, rule, currency_name, currency_id FROM res
