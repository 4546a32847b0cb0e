-- recent_runs: reference SQL (DuckDB, tables as views, UTC)
SELECT CAST(row_number() OVER (ORDER BY extracted_at DESC, run_id DESC) AS INTEGER) AS rank,
  run_id, extraction_type, status, records_processed, error_message, extracted_at
FROM run_log ORDER BY rank LIMIT 10
