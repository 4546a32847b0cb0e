-- market_confidence: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '24 hours')),
a AS (SELECT league, count(*) AS items, sum(chaos_equivalent) AS total_value, avg(chaos_equivalent) AS avg_value,
        count(*) FILTER (WHERE NOT coalesce(low_confidence, false)) AS _ok FROM cl GROUP BY league)
SELECT league, items, total_value, avg_value, _ok / items * 100.0 AS confident_pct,
  CASE WHEN _ok / items * 100.0 > 80 THEN 'High' WHEN _ok / items * 100.0 > 60 THEN 'Medium' ELSE 'Low' END AS band
FROM a
