WITH taken AS (
    SELECT run_id FROM load_runs
    UNION ALL SELECT run_id FROM ${silver_shots}
    UNION ALL SELECT run_id FROM ${folder_runs}
    UNION ALL SELECT run_id FROM ${event_decode}
), sent AS (
    SELECT game_id, queue_position + (SELECT coalesce(max(run_id), 0) FROM taken) AS run_id FROM ${pending_games}
), ledger AS (
    SELECT game_id, run_id, status FROM load_runs UNION ALL SELECT *, 'SUCCESS' FROM sent
), landed AS (
    SELECT e.*, date FROM ${placed_lines} WHERE e.game_id = folder_game AND e.run_id = folder_run
    UNION ALL BY NAME
    FROM ${closed_run_shots}
    UNION ALL BY NAME
    SELECT *, 'SHOT' AS type, id AS event_id FROM shots JOIN sent USING (game_id)
), with_lines AS (
    FROM ${folder_runs} UNION SELECT game_id, run_id FROM landed
), silver AS (
    FROM ${silver_shots} ANTI JOIN with_lines USING (game_id, run_id)
    UNION ALL
    FROM ${cleaned_events}
)
SELECT game_id, run_id, total_shots, total_points, unique_players, status,
       coalesce((SELECT max(game_id) FROM sent), (SELECT max(last_processed_game_id) FROM load_state WHERE id = 1), 0)
           AS cursor_after
FROM ${game_lines} LEFT JOIN ledger USING (game_id, run_id)
