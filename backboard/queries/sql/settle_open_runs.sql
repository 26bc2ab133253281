WITH open_runs AS (
    SELECT game_id, run_id, count(*) AS shots_received
    FROM ${event_decode}
    WHERE route IN ('shot', 'marker')
    GROUP BY game_id, run_id
    HAVING bool_and(route = 'shot')
)
SELECT game_id, run_id, status,
       CASE status WHEN 'SUCCESS' THEN 'released' WHEN 'ERROR' THEN 'abandoned' ELSE 'waiting' END AS action,
       shots_received,
       if(action = 'released', shots_received, 0) AS lines_in_bronze,
       if(action = 'abandoned', shots_received, 0) AS quarantined,
       if(action = 'waiting', shots_received, 0) AS still_waiting
FROM open_runs LEFT JOIN load_runs USING (game_id, run_id)
