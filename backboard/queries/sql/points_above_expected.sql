WITH expected AS (
    SELECT player_id, result, if(shot_type = '3pt', 3, 2) AS worth,
           coalesce(
               (sum(result) OVER spot - sum(result) OVER own) / nullif(count(*) OVER spot - count(*) OVER own, 0),
               avg(result) OVER spot
           ) AS rate
    FROM ${usable_shots}
    WHERE shot_type IN ('2pt', '3pt')
    WINDOW spot AS (PARTITION BY shot_type, floor(hoop_distance)),
           own AS (PARTITION BY shot_type, floor(hoop_distance), player_id)
)
SELECT player_id, count(*) AS attempts, CAST(sum(result * worth) AS BIGINT) AS points,
       sum(worth * rate) AS expected_points, points / nullif(expected_points, 0) AS points_ratio
FROM expected
WHERE player_id IS NOT NULL
GROUP BY player_id
