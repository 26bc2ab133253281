SELECT 'RUN_END' AS type, run_id, game_id, (SELECT count(*) FROM shots s WHERE s.game_id = r.game_id) AS shots_sent
FROM load_runs r
WHERE status = 'SUCCESS' AND game_id IS NOT NULL
