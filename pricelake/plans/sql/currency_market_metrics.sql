-- currency_market_metrics: reference SQL (DuckDB, tables as views, UTC)
WITH cl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM currency_lines),
mm AS (
  SELECT *, chaos_equivalent AS value,
    CAST(coalesce(pay.listing_count, 0) AS BIGINT) + CAST(coalesce(receive.listing_count, 0) AS BIGINT) AS listings,
    chaos_equivalent * (CAST(coalesce(pay.listing_count, 0) AS BIGINT) + CAST(coalesce(receive.listing_count, 0) AS BIGINT)) AS market_cap,
    ln(1.0 + (CAST(coalesce(pay.listing_count, 0) AS BIGINT) + CAST(coalesce(receive.listing_count, 0) AS BIGINT))) * chaos_equivalent AS liquidity_score,
    CASE WHEN currency_type_name IS NULL OR currency_type_name = '' THEN 'Unknown'
         WHEN contains(lower(currency_type_name), 'divine') THEN 'Premium'
         WHEN contains(lower(currency_type_name), 'exalted') OR contains(lower(currency_type_name), 'ancient')
              OR contains(lower(currency_type_name), 'eternal') THEN 'High-Tier'
         WHEN contains(lower(currency_type_name), 'chaos') OR contains(lower(currency_type_name), 'alchemy')
              OR contains(lower(currency_type_name), 'fusing') OR contains(lower(currency_type_name), 'chromatic') THEN 'Mid-Tier'
         ELSE 'Low-Tier' END AS tier
  FROM cl WHERE chaos_equivalent IS NOT NULL AND chaos_equivalent > 0)
SELECT payload_id, line_pos, currency_type_name AS currency_name, value, listings, market_cap, liquidity_score, tier
FROM mm
