-- opportunity_historical_value: reference SQL (DuckDB, tables as views, UTC)
WITH gl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines WHERE polled_at >= (TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL '1 day')),
ge0 AS (
  SELECT *, coalesce(gem_level, 1) AS _level, coalesce(corrupted, false) AS is_corrupted
  FROM gl),
ge1 AS (
  SELECT *,
    coalesce(gem_level = 20, false) AS is_max_level,
    coalesce(gem_quality > 0, false) AS has_quality,
    CASE WHEN chaos_value > 0 AND _level < 20 AND NOT is_corrupted
         THEN chaos_value * (20 - _level) * 0.1 ELSE 0.0 END AS estimated_profit
  FROM ge0),
ge AS (
  SELECT *,
    CASE WHEN chaos_value > 0 THEN estimated_profit / chaos_value * 100.0 ELSE 0.0 END AS profit_margin,
    CASE WHEN name IS NULL OR name = '' THEN 'Unknown'
         WHEN contains(lower(name), 'awakened') THEN 'Awakened'
         WHEN contains(lower(name), 'support') THEN 'Support'
         WHEN contains(lower(name), 'aura') OR contains(lower(name), 'herald') OR contains(lower(name), 'banner') THEN 'Aura/Herald'
         WHEN contains(lower(name), 'curse') OR contains(lower(name), 'mark') THEN 'Curse'
         ELSE 'Active Skill' END AS category
  FROM ge1),
op0 AS (
  SELECT *, (CASE WHEN abs(profit_margin) < 1e15 THEN sign(profit_margin) * floor(abs(profit_margin) * 1e4 + 0.5) / 1e4 ELSE profit_margin END) AS profit_percentage FROM ge WHERE estimated_profit > 0),
op1 AS (
  SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY profit_percentage DESC, line_pos DESC) AS _poll_rank
  FROM op0),
op AS (
  SELECT payload_id, line_pos, league, 'gem' AS opportunity_type, name AS item_name, variant AS item_variant,
    chaos_value AS current_chaos_value, profit_percentage,
    CASE WHEN listing_count IS NULL THEN NULL ELSE least(listing_count / 50.0, 1.0) END AS confidence_score,
    listing_count, gem_level, gem_quality, polled_at AS created_at
  FROM op1 WHERE _poll_rank <= 50),
quotes AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines WHERE chaos_value > 0)
SELECT o.payload_id, o.line_pos, o.league, o.item_name, o.item_variant, o.created_at, o.current_chaos_value,
  count(q.payload_id) AS historical_quotes, avg(q.chaos_value) AS historical_avg_chaos_value
FROM op o LEFT JOIN quotes q ON q.league = o.league AND q.name IS NOT DISTINCT FROM o.item_name
  AND q.variant IS NOT DISTINCT FROM o.item_variant AND q.polled_at < o.created_at
GROUP BY ALL
