-- gem_category_distribution: reference SQL (DuckDB, tables as views, UTC)
WITH gl AS (SELECT DISTINCT ON (payload_id, line_pos) * FROM gem_lines),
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
  FROM ge1)
SELECT category, count(*) AS n FROM ge GROUP BY category
