-- opportunity_job_history: reference SQL (DuckDB, tables as views, UTC)
WITH runs AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-06-30 00:00:00+00', INTERVAL '6 hours')) AS created_at),
gl AS (
  SELECT * FROM (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines) JOIN runs
    ON polled_at >= created_at - INTERVAL '2 hours' AND polled_at <= created_at AND landed_at <= created_at),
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
  SELECT *, row_number() OVER (PARTITION BY created_at, league
                               ORDER BY profit_percentage DESC, polled_at DESC, payload_id DESC, line_pos DESC) AS rank
  FROM op0)
SELECT created_at, league, CAST(rank AS INTEGER) AS rank, payload_id, line_pos, 'gem' AS opportunity_type, name AS item_name,
  variant AS item_variant, chaos_value AS current_chaos_value, profit_percentage,
  CASE WHEN listing_count IS NULL THEN NULL ELSE least(listing_count / 50.0, 1.0) END AS confidence_score,
  gem_level, gem_quality, listing_count, 'gem_leveling' AS strategy
FROM op1 WHERE rank <= 50 AND created_at >= TIMESTAMPTZ '2026-06-29 00:00:00+00'
