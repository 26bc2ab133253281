WITH gaps AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at))
                  OVER (PARTITION BY game_id, run_id ORDER BY received_at, msg_offset) > 60000000 AS opens
    FROM ${routed_messages}
    WHERE route IN ('shot', 'marker')
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY game_id, run_id ORDER BY received_at, msg_offset) AS session_no,
           min(received_at) FILTER (route = 'marker') OVER (PARTITION BY game_id, run_id) AS first_marker_at
    FROM gaps
)
SELECT game_id, run_id, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) FILTER (route = 'shot') AS shots, count(*) FILTER (route = 'marker') AS markers,
       coalesce(min(first_marker_at) > last_at, true) AS stalled
FROM numbered
GROUP BY game_id, run_id, session_no
