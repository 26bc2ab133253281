WITH RECURSIVE busy AS (
    SELECT player_id, CAST(floor(x / 3) AS INTEGER) AS cx, CAST(floor(y / 3) AS INTEGER) AS cy,
           count(*) AS taken, sum(result) AS scored, sum(x) AS sum_x, sum(y) AS sum_y
    FROM ${usable_shots}
    WHERE player_id IS NOT NULL
    GROUP BY ALL
    HAVING taken >= 3
), reached AS (
    SELECT player_id, cx, cy, [cx, cy] AS origin FROM busy
    UNION
    SELECT b.player_id, b.cx, b.cy, r.origin
    FROM reached r JOIN busy b ON b.player_id = r.player_id AND abs(b.cx - r.cx) <= 1 AND abs(b.cy - r.cy) <= 1
), labelled AS (SELECT player_id, cx, cy, min(origin) AS corner FROM reached GROUP BY ALL)
SELECT player_id, corner[1] AS cell_x, corner[2] AS cell_y, count(*) AS cells,
       CAST(sum(taken) AS BIGINT) AS attempts, CAST(sum(scored) AS BIGINT) AS made,
       sum(sum_x) / attempts AS centre_x, sum(sum_y) / attempts AS centre_y
FROM busy JOIN labelled USING (player_id, cx, cy)
GROUP BY player_id, corner
