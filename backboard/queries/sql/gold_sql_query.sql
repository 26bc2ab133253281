WITH players AS (
    SELECT player_id, game_id, run_id,
           count(*) FILTER (shot_zone = 'three_point') AS attempts,
           CAST(sum(points_scored) FILTER (shot_zone = 'three_point') AS BIGINT) AS points,
           count(*) AS player_shots,
           CAST(sum(sum(points_scored)) OVER (PARTITION BY game_id, run_id) AS BIGINT) AS game_points
    FROM ${silver_shots}
    GROUP BY player_id, game_id, run_id
)
SELECT *, attempts / player_shots AS attempt_share, points / nullif(game_points, 0) AS point_share
FROM players
WHERE attempts >= 5 AND player_id IS NOT NULL AND run_id IS NOT NULL
