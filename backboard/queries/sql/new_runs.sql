-- The run that each pending game gets when it is sent.
SELECT game_id, shot_count, queue_position + (SELECT coalesce(max(run_id), 0) FROM load_runs) AS run_id
FROM ${pending_games}
