-- Career totals over each game's highest run in the enclosing query's table "silver".
SELECT player_id, count(DISTINCT game_id) AS games_played, count(*) AS shots,
       CAST(sum(shot_made) AS BIGINT) AS made, CAST(sum(points_scored) AS BIGINT) AS points
FROM (FROM silver QUALIFY run_id = max(run_id) OVER (PARTITION BY game_id))
WHERE player_id IS NOT NULL
GROUP BY player_id
