SELECT id, min(id) OVER alike AS original_id, count(*) OVER alike AS entries, game_id, player_id, period, time
FROM shots
WHERE game_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND time IS NOT NULL
WINDOW alike AS (
    PARTITION BY game_id, player_id, result, x, y, shot_type, period, time, score_after_shot,
                 score_differential_after_shot, score_differential_before_shot
)
QUALIFY id > original_id
