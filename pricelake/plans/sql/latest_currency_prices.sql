-- latest_currency_prices: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines WHERE currency_type_name IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY currency_type_name ORDER BY polled_at DESC, payload_id DESC, line_pos DESC) AS _rn FROM cl)
SELECT currency_type_name AS currency_name, league, chaos_equivalent AS chaos_value, "count",
  CAST(coalesce(pay.listing_count, 0) AS BIGINT) + CAST(coalesce(receive.listing_count, 0) AS BIGINT) AS total_listing_count,
  polled_at AS extracted_at
FROM o WHERE _rn = 1
