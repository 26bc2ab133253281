WITH tallies AS (
    SELECT game_id, run_id, count(*) FILTER (route = 'shot') AS shots_written,
           count(*) FILTER (route = 'marker') AS markers,
           arg_min(shots_sent, msg_offset) FILTER (route = 'marker') AS shots_sent
    FROM ${event_decode}
    WHERE route IN ('shot', 'marker')
    GROUP BY ALL
)
SELECT *,
       CASE WHEN markers = 0 THEN 'OPEN'
            WHEN shots_sent = -1 THEN 'UNCHECKED'
            WHEN shots_written < shots_sent THEN 'SHORT'
            WHEN shots_written > shots_sent THEN 'OVER'
            ELSE 'EXACT' END AS status
FROM tallies
