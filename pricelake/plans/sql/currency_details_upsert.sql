-- currency_details_upsert: reference SQL (DuckDB, tables as views, UTC)
WITH w AS (
  SELECT currency_id, arg_max_null(name, (polled_at, payload_id, pos)) AS name, arg_max_null(icon, (polled_at, payload_id, pos)) AS icon,
    arg_max_null(trade_id, (polled_at, payload_id, pos)) AS trade_id
  FROM currency_detail_lines GROUP BY currency_id)
SELECT coalesce(c.currency_id, w.currency_id) AS currency_id,
  CASE WHEN w.currency_id IS NOT NULL THEN w.name ELSE c.currency_name END AS currency_name,
  CASE WHEN w.currency_id IS NOT NULL THEN w.icon ELSE c.icon_url END AS icon_url,
  CASE WHEN w.currency_id IS NOT NULL THEN w.trade_id ELSE c.trade_id END AS trade_id,
  CASE WHEN c.currency_id IS NOT NULL THEN c.created_at ELSE TIMESTAMPTZ '2026-06-30 00:00:00+00' END AS created_at,
  CASE WHEN w.currency_id IS NOT NULL THEN TIMESTAMPTZ '2026-06-30 00:00:00+00' ELSE c.updated_at END AS updated_at
FROM currency_catalog c FULL OUTER JOIN w ON c.currency_id = w.currency_id
