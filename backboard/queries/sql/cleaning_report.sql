WITH marked AS (
    SELECT *, result IS NULL OR x IS NULL OR y IS NULL OR event_id IS NULL OR game_id IS NULL AS incomplete
    FROM shot_events
), counts AS (
    SELECT game_id, run_id,
           count(*) FILTER (type = 'SHOT') AS bronze_count,
           count(*) FILTER (type = 'SHOT' AND incomplete) AS incomplete_count,
           count(DISTINCT event_id) FILTER (type = 'SHOT' AND NOT incomplete) AS silver_count
    FROM marked
    GROUP BY ALL
)
SELECT game_id, run_id, bronze_count, incomplete_count,
       bronze_count - silver_count - incomplete_count AS duplicate_count,
       silver_count,
       bronze_count - silver_count AS records_removed,
       records_removed / nullif(bronze_count, 0) * 100 AS removed_percentage
FROM counts
