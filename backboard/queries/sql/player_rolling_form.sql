WITH played AS (
    SELECT player_id, game_id, CAST(sum(points_scored) AS BIGINT) AS points, sum(shot_made) AS made, count(*) AS shots
    FROM ${current_shots}
    WHERE player_id IS NOT NULL
    GROUP BY ALL
)
SELECT player_id, game_id, row_number() OVER career AS game_no, points,
       avg(points) OVER form AS form_points,
       sum(made) OVER form / sum(shots) OVER form AS form_fg_rate,
       CAST(sum(points) OVER career AS BIGINT) AS career_points,
       game_no = 1 OR coalesce(
           points > max(points) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), points IS NOT NULL
       ) AS is_career_high
FROM played
WINDOW career AS (PARTITION BY player_id ORDER BY game_id),
       form AS (PARTITION BY player_id ORDER BY game_id ROWS 4 PRECEDING)
