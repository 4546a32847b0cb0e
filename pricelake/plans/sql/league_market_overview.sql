-- league_market_overview: reference SQL (DuckDB, tables as views, UTC)
WITH c AS (SELECT league, count(*) AS n, max(polled_at) AS t FROM (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines) GROUP BY league),
g AS (SELECT league, count(*) AS n, max(polled_at) AS t FROM (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines) GROUP BY league),
k AS (SELECT league, count(*) AS n, max(polled_at) AS t FROM (SELECT DISTINCT ON (payload_id, line_pos) * FROM card_lines) GROUP BY league),
d AS (SELECT league, count(*) AS items, avg(chaos_equivalent) AS avg_value,
        count(*) FILTER (WHERE NOT coalesce(low_confidence, false)) / count(*) * 100.0 AS pct
      FROM (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '24 hours'))
      GROUP BY league)
SELECT l.league_name, l.display_name, l.is_active, coalesce(c.n, 0) AS currency_rows, coalesce(g.n, 0) AS gem_rows,
  coalesce(k.n, 0) AS card_rows, greatest(c.t, g.t, k.t) AS latest_quote, coalesce(d.items, 0) AS items_24h,
  d.avg_value AS avg_value_24h, d.pct AS confident_pct_24h
FROM leagues l LEFT JOIN c ON l.league_name = c.league LEFT JOIN g ON l.league_name = g.league
  LEFT JOIN k ON l.league_name = k.league LEFT JOIN d ON l.league_name = d.league
