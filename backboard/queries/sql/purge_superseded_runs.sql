WITH stored AS (SELECT game_id, run_id, count(*) AS rows_before FROM ${silver_shots} GROUP BY ALL)
SELECT game_id, stored.run_id, newest.run_id AS current_run_id,
       coalesce(stored.run_id < newest.run_id, false) AS purged,
       rows_before,
       if(purged, 0, rows_before) AS rows_after
FROM stored LEFT JOIN ${current_runs} newest USING (game_id)
