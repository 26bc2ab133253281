-- Each game's newest successful run that has clean shots.
SELECT game_id, max(run_id) AS run_id
FROM ${silver_shots} SEMI JOIN (FROM load_runs WHERE status = 'SUCCESS') USING (game_id, run_id)
GROUP BY game_id
