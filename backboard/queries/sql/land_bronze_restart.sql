WITH routed AS (
    SELECT *, row_number() OVER (ORDER BY msg_offset) <= count(*) OVER () // 2 AS early FROM ${event_decode}
)
SELECT game_id, run_id,
       bool_or(route = 'marker' AND early) AS closed_after_stop,
       if(closed_after_stop, count(*) FILTER (route = 'shot' AND early), 0) AS lines_after_stop,
       bool_or(route = 'marker') AS closed_final,
       if(closed_final, count(*) FILTER (route = 'shot'), 0) AS lines_final
FROM routed
WHERE route IN ('shot', 'marker')
GROUP BY game_id, run_id
