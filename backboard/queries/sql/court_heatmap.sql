WITH cells AS (
    SELECT CAST(least(floor(x / 2), 24) AS INTEGER) AS cell_x, CAST(least(floor(y / 2), 46) AS INTEGER) AS cell_y,
           count(*) AS attempts, count(*) FILTER (shot_made = 1) AS made, CAST(sum(points_scored) AS BIGINT) AS points
    FROM ${current_shots}
    WHERE x BETWEEN 0 AND 50 AND y BETWEEN 0 AND 94
    GROUP BY ALL
)
SELECT *, made / attempts AS fg_rate, points / attempts AS points_per_shot,
       attempts / sum(attempts) OVER () AS attempt_share,
       (SELECT sum(near.made) / sum(near.attempts) FROM cells near
        WHERE abs(near.cell_x - cells.cell_x) <= 1 AND abs(near.cell_y - cells.cell_y) <= 1) AS smoothed_fg_rate
FROM cells
