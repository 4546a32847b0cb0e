-- unprocessed_quotes: reference SQL (DuckDB, tables as views, UTC)
WITH done AS (
  SELECT DISTINCT payload_id, line_pos FROM currency_lines
  WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '3 hours') AND landed_at <= TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '1 hour'),
cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '2 hours') AND (pay IS NOT NULL OR receive IS NOT NULL))
SELECT cl.payload_id, cl.line_pos, league, polled_at AS extracted_at, landed_at
FROM cl ANTI JOIN done ON cl.payload_id = done.payload_id AND cl.line_pos = done.line_pos
