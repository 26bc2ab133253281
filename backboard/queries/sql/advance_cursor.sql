WITH state AS (SELECT coalesce(max(last_processed_game_id), 0) AS last_game FROM load_state WHERE id = 1),
     attempted AS (
         SELECT game_id, bool_or(status = 'SUCCESS') AS done FROM load_runs WHERE game_id IS NOT NULL GROUP BY game_id
     ),
     blocking AS (SELECT min(game_id) AS game_id FROM attempted WHERE NOT done)
SELECT (SELECT coalesce(max(a.game_id), 0) FROM attempted a
        WHERE a.done AND (blocking.game_id IS NULL OR a.game_id < blocking.game_id)) AS derived_cursor,
       (SELECT last_game FROM state) AS stored_cursor,
       blocking.game_id AS blocking_game_id,
       (SELECT count(*) FROM attempted WHERE done) AS games_done,
       (SELECT count(*) FROM attempted WHERE NOT done) AS games_unfinished,
       (SELECT count(*) FROM attempted a WHERE NOT done AND a.game_id <= (SELECT last_game FROM state))
           AS games_passed_over
FROM blocking
