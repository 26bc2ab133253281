SELECT grouping(period) = 0 AS by_period, grouping(shot_zone) = 0 AS by_zone, grouping(shot_value) = 0 AS by_value,
       period, shot_zone, shot_value,
       count(*) AS attempts,
       CAST(sum(shot_made) AS BIGINT) AS made,
       CAST(sum(points_scored) AS BIGINT) AS points,
       made / attempts AS fg_rate,
       count(DISTINCT player_id) AS players,
       count(DISTINCT game_id) AS games
FROM ${current_shots}
GROUP BY CUBE (period, shot_zone, shot_value)
HAVING count(*) > 0
