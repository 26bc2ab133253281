WITH pending AS ${pending_games},
     state AS (SELECT coalesce(max(last_processed_game_id), 0) AS last_game FROM load_state WHERE id = 1),
     calls AS (
         SELECT 1 AS call_no, game_id, 'ERROR' AS status FROM pending WHERE queue_position = 1
         UNION ALL
         SELECT 2, game_id, 'SUCCESS' FROM pending
         UNION ALL
         SELECT call_no, NULL, 'SKIPPED' FROM unnest([1, 2, 3]) AS idle(call_no)
         WHERE call_no = 3 OR NOT EXISTS (FROM pending)
     )
SELECT (SELECT coalesce(max(run_id), 0) FROM load_runs) + row_number() OVER (ORDER BY call_no, game_id) AS run_id,
       call_no, game_id, status,
       CAST(status = 'SUCCESS' AS BIGINT) AS markers,
       coalesce(if(call_no > 1, (SELECT max(game_id) FROM pending), NULL), (SELECT last_game FROM state))
           AS cursor_after
FROM calls
