-- trade_info_roundtrip: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines)
SELECT payload_id, line_pos, pay.value AS pay_value, receive.value AS receive_value,
  pay.listing_count AS pay_listing_count, receive.listing_count AS receive_listing_count,
  pay.pay_currency_id AS pay_currency_id, receive.get_currency_id AS receive_currency_id,
  try_cast(regexp_replace(coalesce(nullif(pay.sample_time_utc, ''), nullif(receive.sample_time_utc, '')), '(\.[0-9][0-9][0-9][0-9][0-9][0-9])[0-9]+', '\1') AS TIMESTAMPTZ) AS sample_time_utc
FROM cl
