-- item_snapshot_load: reference SQL (DuckDB, tables as views, UTC)
WITH g AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines),
c AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM card_lines),
u AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM unique_lines)
SELECT 'gem' AS item_class, payload_id, line_pos, league, polled_at AS extracted_at, name AS item_name,
  CAST(NULL AS VARCHAR) AS item_type, variant, coalesce(chaos_value, 0.0) AS chaos_value,
  coalesce(divine_value, 0.0) AS divine_value, CAST(coalesce(listing_count, 0) AS BIGINT) AS listing_count,
  CAST(coalesce("count", 0) AS BIGINT) AS "count", coalesce(low_confidence, false) AS low_confidence,
  coalesce(corrupted, false) AS corrupted, gem_level, gem_quality, CAST(NULL AS INTEGER) AS stack_size,
  CAST(NULL AS INTEGER) AS links, CAST(NULL AS INTEGER) AS item_level, CAST(NULL AS VARCHAR) AS base_type
FROM g
UNION ALL
SELECT 'card', payload_id, line_pos, league, polled_at, name, NULL, NULL, coalesce(chaos_value, 0.0),
  coalesce(divine_value, 0.0), CAST(coalesce(listing_count, 0) AS BIGINT), CAST(coalesce("count", 0) AS BIGINT),
  coalesce(low_confidence, false), false, NULL, NULL, stack_size, NULL, NULL, NULL
FROM c
UNION ALL
SELECT 'unique', payload_id, line_pos, league, polled_at, name, item_type, variant, coalesce(chaos_value, 0.0),
  coalesce(divine_value, 0.0), CAST(coalesce(listing_count, 0) AS BIGINT), CAST(coalesce("count", 0) AS BIGINT),
  coalesce(low_confidence, false), coalesce(corrupted, false), NULL, NULL, NULL, links, level_required, base_type
FROM u
