WITH career AS (
    SELECT player_id, result,
           lag(result) OVER (PARTITION BY player_id ORDER BY game_id, seq) AS previous,
           row_number() OVER (PARTITION BY player_id ORDER BY game_id, seq)
               - row_number() OVER (PARTITION BY player_id, result ORDER BY game_id, seq) AS streak
    FROM ${ordered_shots}
    WHERE player_id IS NOT NULL AND result IN (0, 1)
), measured AS (SELECT *, count(*) OVER (PARTITION BY player_id, result, streak) AS length FROM career)
SELECT player_id, count(*) AS attempts,
       coalesce(max(length) FILTER (result = 1), 0) AS longest_made_streak,
       coalesce(max(length) FILTER (result = 0), 0) AS longest_missed_streak,
       avg(result) FILTER (previous = 1) AS fg_rate_after_make,
       avg(result) FILTER (previous = 0) AS fg_rate_after_miss
FROM measured
GROUP BY player_id
