WITH numbered AS (
    SELECT msg_offset, route, run_id,
           count(*) FILTER (route = 'marker')
               OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
    FROM ${event_decode}
    WHERE route IN ('shot', 'marker')
)
SELECT msg_offset, route, run_id,
       first_value(run_id) OVER so_far AS expected_run_id,
       first_value(msg_offset) OVER so_far AS stretch_offset
FROM numbered
WINDOW so_far AS (PARTITION BY stretch ORDER BY msg_offset)
QUALIFY run_id <> expected_run_id
