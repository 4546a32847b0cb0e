-- card_page_stats: reference SQL (DuckDB, tables as views, UTC)
WITH k AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM card_lines WHERE league = 'Ember' AND polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '7 days')),
b AS (SELECT CAST(row_number() OVER (ORDER BY chaos_value DESC NULLS FIRST, polled_at DESC, payload_id DESC, line_pos DESC) AS INTEGER) AS rank, * FROM k),
b100 AS (SELECT * FROM b WHERE rank <= 100),
bp AS (SELECT *, coalesce(chaos_value > 0, false) AS _priced,
         sum(CASE WHEN coalesce(chaos_value > 0, false) THEN 1 ELSE 0 END) OVER (ORDER BY rank) AS _running FROM b100)
SELECT count(*) AS cards, arg_min_null(name, rank) AS top_card, avg(CASE WHEN chaos_value <> 0 THEN chaos_value END) AS avg_value,
  count(*) FILTER (WHERE low_confidence) AS low_confidence_count
FROM bp
