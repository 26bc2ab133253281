SELECT folder_game AS game_id, folder_run AS run_id,
       count(DISTINCT object_path) AS file_count,
       count(*) AS line_count,
       min(date) AS first_date,
       max(date) AS last_date,
       count(DISTINCT [e.game_id, e.run_id]) FILTER (e.type = 'SHOT') AS payload_runs,
       count(*) FILTER (
           e.type = 'SHOT' AND (e.game_id IS DISTINCT FROM folder_game OR e.run_id IS DISTINCT FROM folder_run)
       ) AS foreign_lines,
       row_number() OVER (ORDER BY folder_run DESC, folder_game) = 1 AS is_latest
FROM ${placed_lines}
GROUP BY folder_game, folder_run
