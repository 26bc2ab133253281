WITH taken AS (
    SELECT *, CAST(sum(points_scored) OVER (PARTITION BY player_id, game_id) AS BIGINT) AS game_points
    FROM ${current_shots}
    WHERE player_id IS NOT NULL
)
SELECT player_id,
       count(DISTINCT game_id) AS games_played,
       count(*) AS career_shots,
       CAST(sum(shot_made) AS BIGINT) AS career_made,
       CAST(sum(points_scored) AS BIGINT) AS career_points,
       career_made / career_shots AS career_fg_pct,
       avg(shot_distance) AS avg_career_distance,
       (career_made + count(*) FILTER (shot_type = '3pt' AND shot_made = 1) / 2) / career_shots * 100
           AS effective_fg_percentage,
       career_shots / games_played AS shots_per_game,
       career_points / games_played AS points_per_game,
       max(game_points) AS best_game_points,
       first(game_id ORDER BY game_points DESC NULLS LAST, game_id) AS best_game_id
FROM taken
GROUP BY player_id
