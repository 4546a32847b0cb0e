WITH lines AS (
    SELECT 'currency' AS history, payload_id, line_pos, league, polled_at, landed_at FROM currency_lines
    UNION ALL SELECT 'gem', payload_id, line_pos, league, polled_at, landed_at FROM gem_lines
    UNION ALL SELECT 'card', payload_id, line_pos, league, polled_at, landed_at FROM card_lines
    UNION ALL SELECT 'unique', payload_id, line_pos, league, polled_at, landed_at FROM unique_lines
), received AS (
    SELECT landed_at::DATE AS run_date, history, count(*) AS lines_read FROM lines GROUP BY ALL
), added AS (
    SELECT history, payload_id, line_pos, min(landed_at)::DATE AS run_date, min(polled_at)::DATE AS polled, min(league) AS league
    FROM lines GROUP BY history, payload_id, line_pos
), counted AS (
    SELECT run_date, history, count(*) AS rows_added, count(*) FILTER (polled < run_date) AS late_rows,
           count(DISTINCT (league, polled)) AS partitions_touched
    FROM added GROUP BY ALL
)
SELECT run_date, history, lines_read, coalesce(rows_added, 0) AS rows_added, coalesce(late_rows, 0) AS late_rows,
       coalesce(partitions_touched, 0) AS partitions_touched
FROM received LEFT JOIN counted USING (run_date, history)
