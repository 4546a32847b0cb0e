-- arbitrage_day_state: reference SQL (DuckDB, tables as views, UTC)
WITH polls AS (
  SELECT DISTINCT payload_id, league, polled_at FROM currency_lines
  UNION SELECT DISTINCT payload_id, league, polled_at FROM currency_detail_lines),
last_ AS (
  SELECT league, CAST(polled_at AS DATE) AS snapshot_date, arg_max_null(payload_id, (polled_at, payload_id)) AS payload_id
  FROM polls GROUP BY league, CAST(polled_at AS DATE)),
rl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM (SELECT * FROM currency_lines WHERE payload_id IN (SELECT payload_id FROM last_))),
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
  FROM cand GROUP BY payload_id, line_pos, rule),
rs AS (SELECT rl.*, res.currency_name AS resolved_name, res.currency_id AS resolved_id
       FROM rl JOIN res ON rl.payload_id = res.payload_id AND rl.line_pos = res.line_pos),
arb0 AS (
  SELECT *, 1.0 / pay.value AS _buy, receive.value AS _sell,
    coalesce(pay.listing_count, 0) AS _pl, coalesce(receive.listing_count, 0) AS _rl
  FROM rs WHERE pay.value > 0 AND receive.value > 0),
arb1 AS (
  SELECT *, _sell - _buy AS _spread, (_sell - _buy) / _buy * 100.0 AS _pct,
    least(_pl, _rl) AS _lo, greatest(_pl, _rl) AS _hi
  FROM arb0),
arb2 AS (
  SELECT *, CAST(least(greatest(
      (CASE WHEN _lo >= 50 THEN 90 WHEN _lo >= 20 THEN 70 WHEN _lo >= 10 THEN 50 WHEN _lo >= 5 THEN 30 ELSE 10 END)
    - (CASE WHEN _hi / CAST(greatest(_lo, 1) AS DOUBLE) > 10 THEN 20
            WHEN _hi / CAST(greatest(_lo, 1) AS DOUBLE) > 5 THEN 10 ELSE 0 END)
    - (CASE WHEN _pct > 100 AND _lo < 10 THEN 30 WHEN _pct > 50 AND _lo < 5 THEN 20 ELSE 0 END), 0), 100) AS INTEGER)
    AS confidence_score
  FROM arb1),
arb3 AS (
  SELECT *, (_lo < 5 OR confidence_score < 25 OR (_pct > 200 AND _lo < 10)) AS is_low_confidence
  FROM arb2),
arb AS (
  SELECT *,
    (_sell > _buy AND _pct > 0.01 AND NOT is_low_confidence) AS arbitrage_opportunity,
    (CASE WHEN abs(_buy) < 1e15 THEN sign(_buy) * floor(abs(_buy) * 1e4 + 0.5) / 1e4 ELSE _buy END) AS buy_price_chaos,
    (CASE WHEN abs(_sell) < 1e15 THEN sign(_sell) * floor(abs(_sell) * 1e4 + 0.5) / 1e4 ELSE _sell END) AS sell_price_chaos,
    (CASE WHEN abs(_spread) < 1e15 THEN sign(_spread) * floor(abs(_spread) * 1e4 + 0.5) / 1e4 ELSE _spread END) AS spread_chaos,
    (CASE WHEN abs(_pct) < 1e15 THEN sign(_pct) * floor(abs(_pct) * 1e2 + 0.5) / 1e2 ELSE _pct END) AS spread_percentage,
    CAST(_pl - _rl AS INTEGER) AS listing_count_difference
  FROM arb3)
SELECT arb.league, last_.snapshot_date, arb.payload_id, line_pos, resolved_name AS currency_name,
  resolved_id AS currency_id, spread_percentage, confidence_score, is_low_confidence, arbitrage_opportunity
FROM arb JOIN last_ ON arb.payload_id = last_.payload_id
