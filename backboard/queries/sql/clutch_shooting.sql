WITH marked AS (
    SELECT *, coalesce(score_diff_before BETWEEN -5 AND 5 AND (
               period > 4 OR period = 4 AND regexp_full_match(time, '0:[0-9]{2}:[0-9]{2}') AND time[3:4] >= '05'
           ), false) AS clutch
    FROM ${current_shots}
    WHERE player_id IS NOT NULL
)
SELECT player_id,
       count(*) FILTER (clutch) AS clutch_attempts,
       count(*) FILTER (clutch AND shot_made = 1) AS clutch_made,
       count(DISTINCT game_id) FILTER (clutch) AS clutch_games,
       CAST(sum(points_scored) FILTER (clutch) AS BIGINT) AS clutch_points,
       clutch_made / clutch_attempts AS clutch_fg_rate,
       count(*) FILTER (NOT clutch) AS other_attempts,
       count(*) FILTER (NOT clutch AND shot_made = 1) / nullif(other_attempts, 0) AS other_fg_rate
FROM marked
GROUP BY player_id
HAVING clutch_attempts > 0
