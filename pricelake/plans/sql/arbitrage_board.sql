-- arbitrage_board: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE league = 'Ember' AND polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '24 hours')),
arb0 AS (
  SELECT *, 1.0 / pay.value AS _buy, receive.value AS _sell,
    coalesce(pay.listing_count, 0) AS _pl, coalesce(receive.listing_count, 0) AS _rl
  FROM cl WHERE pay.value > 0 AND receive.value > 0),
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
SELECT CAST(row_number() OVER (ORDER BY spread_percentage DESC, confidence_score DESC, polled_at DESC, payload_id DESC, line_pos DESC) AS INTEGER) AS rank,
  payload_id, line_pos, currency_type_name AS currency_name, buy_price_chaos, sell_price_chaos, spread_percentage,
  confidence_score, arbitrage_opportunity
FROM arb
ORDER BY rank
LIMIT 100
