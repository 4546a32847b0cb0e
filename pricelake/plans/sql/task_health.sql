-- task_health: reference SQL (DuckDB, tables as views, UTC)
WITH runs AS (
  SELECT *, lower(status) = 'success' AS good,
    count(*) FILTER (lower(status) = 'success') OVER (PARTITION BY extraction_type ORDER BY extracted_at DESC, run_id DESC) AS later_successes
  FROM run_log)
SELECT extraction_type, count(*) AS runs, count(*) FILTER (NOT good) AS failures,
  count(*) FILTER (NOT good AND extracted_at >= TIMESTAMPTZ '2026-06-29 00:00:00+00') AS failures_24h,
  max(extracted_at) FILTER (good) AS last_success, count(*) FILTER (later_successes = 0) AS failing_streak,
  (list(error_message ORDER BY extracted_at DESC, run_id DESC) FILTER (NOT good))[1] AS last_error
FROM runs GROUP BY extraction_type
