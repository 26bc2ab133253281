WITH dropped AS (
    FROM shot_events
    EXCEPT ALL
    SELECT type, run_id, event_id, game_id, period, player_id, result, score_after_shot, score_diff_after,
           score_diff_before, shot_type, time, x, y, emitted_at, date
    FROM ${silver_shots}
)
SELECT *,
       CASE WHEN type IS DISTINCT FROM 'SHOT' THEN 'not_a_shot'
            WHEN result IS NULL THEN 'missing_result'
            WHEN x IS NULL THEN 'missing_x'
            WHEN y IS NULL THEN 'missing_y'
            WHEN event_id IS NULL THEN 'missing_event_id'
            WHEN game_id IS NULL THEN 'missing_game_id'
            ELSE 'duplicate' END AS reason
FROM dropped
