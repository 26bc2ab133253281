WITH pairs AS (
    SELECT coalesce(s.game_id, c.game_id) AS game_id, s.id, c.event_id,
           (s.player_id, s.result, s.x, s.y, s.shot_type, s.period)
               IS DISTINCT FROM (c.player_id, c.result, c.x, c.y, c.shot_type, c.period) AS differs
    FROM (FROM shots WHERE game_id IS NOT NULL AND result IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL) s
    FULL JOIN ${current_shots} c ON s.game_id = c.game_id AND s.id = c.event_id
)
SELECT game_id,
       count(*) FILTER (id = event_id AND NOT differs) AS matching,
       count(*) FILTER (id = event_id AND differs) AS changed,
       count(*) FILTER (event_id IS NULL) AS only_in_source,
       count(*) FILTER (id IS NULL) AS only_in_silver,
       CASE WHEN count(event_id) = 0 THEN 'not_loaded'
            WHEN changed + only_in_source + only_in_silver = 0 THEN 'in_step'
            ELSE 'differs' END AS verdict
FROM pairs
GROUP BY game_id
