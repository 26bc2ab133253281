WITH silver AS (FROM ${silver_shots} WHERE run_id IS NOT NULL), replays AS (
    SELECT game_id, run_id, lag(run_id) OVER (PARTITION BY game_id ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT game_id, run_id FROM silver)
    QUALIFY previous_run_id IS NOT NULL
), newer AS (FROM replays JOIN silver USING (game_id, run_id)),
   renamed AS (SELECT * RENAME (run_id AS previous_run_id) FROM silver),
   older AS (FROM replays JOIN renamed USING (game_id, previous_run_id)),
   compared AS (
    SELECT game_id, run_id, event_id, previous_run_id,
           CASE WHEN o.type IS NULL THEN 'added' WHEN n.type IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           if(change_kind = 'changed', concat_ws(',',
               if(n.player_id IS DISTINCT FROM o.player_id, 'player_id', NULL),
               if(n.result IS DISTINCT FROM o.result, 'result', NULL),
               if(n.x IS DISTINCT FROM o.x, 'x', NULL),
               if(n.y IS DISTINCT FROM o.y, 'y', NULL),
               if(n.shot_type IS DISTINCT FROM o.shot_type, 'shot_type', NULL),
               if(n.period IS DISTINCT FROM o.period, 'period', NULL)
           ), NULL) AS changed_fields,
           CAST(if(n.type IS NULL, 0, n.points_scored) AS BIGINT) - if(o.type IS NULL, 0, o.points_scored)
               AS points_change
    FROM newer n FULL JOIN older o USING (game_id, run_id, event_id, previous_run_id)
)
FROM compared WHERE changed_fields IS DISTINCT FROM ''
