WITH baskets AS (
    SELECT game_id, id, seq, CAST(score_differential_after_shot AS HUGEINT) - score_differential_before_shot AS swing,
           if(swing > 0, 'home', 'away') AS side
    FROM ${ordered_shots}
    WHERE result = 1 AND swing <> 0
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY seq)
                  - row_number() OVER (PARTITION BY game_id, side ORDER BY seq) AS burst
    FROM baskets
)
SELECT game_id, arg_min(id, seq) AS first_shot_id, arg_max(id, seq) AS last_shot_id, side, count(*) AS baskets,
       try_cast(sum(abs(swing)) AS BIGINT) AS points
FROM numbered
GROUP BY game_id, side, burst
HAVING sum(abs(swing)) >= 8
