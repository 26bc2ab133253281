WITH state AS (SELECT coalesce(max(last_processed_game_id), 0) AS last_game FROM load_state WHERE id = 1)
SELECT g.id AS game_id,
       row_number() OVER (ORDER BY g.id) AS queue_position,
       (SELECT count(*) FROM shots s WHERE s.game_id = g.id) AS shot_count,
       (SELECT count(*) FROM load_runs r WHERE r.game_id = g.id) AS earlier_attempts
FROM games g
WHERE g.id > (SELECT last_game FROM state)
