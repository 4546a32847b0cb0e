-- quote_side_metrics: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines),
s AS (
  SELECT payload_id, line_pos,
    CAST(coalesce(pay.count, 0) AS BIGINT) + CAST(coalesce(receive.count, 0) AS BIGINT) AS _trades,
    CAST(greatest(coalesce(pay.data_point_count, 0), coalesce(receive.data_point_count, 0)) AS INTEGER) AS data_point_count,
    coalesce(pay.includes_secondary, false) OR coalesce(receive.includes_secondary, false) AS includes_secondary,
    CAST(coalesce(pay.listing_count, 0) AS BIGINT) + CAST(coalesce(receive.listing_count, 0) AS BIGINT) AS total_listing_count,
    coalesce(nullif(pay.sample_time_utc, ''), nullif(receive.sample_time_utc, '')) AS sample_time_utc,
    CAST(coalesce(nullif(pay.league_id, 0), nullif(receive.league_id, 0)) AS INTEGER) AS league_id
  FROM cl)
SELECT payload_id, line_pos, data_point_count, includes_secondary, total_listing_count, sample_time_utc, league_id,
  CASE WHEN _trades > 0 THEN total_listing_count / _trades ELSE 0.0 END AS liquidity_score
FROM s
