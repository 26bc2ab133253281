WITH lines AS MATERIALIZED ${placed_lines}, runs AS (
    SELECT folder_game AS game_id, folder_run AS run_id, min(object_path) AS first_path,
           count(DISTINCT object_path) AS files,
           row_number() OVER (ORDER BY folder_run DESC, folder_game) = 1 AS is_latest
    FROM lines GROUP BY folder_game, folder_run
), landed AS (
    SELECT e.*, date FROM lines
    WHERE e.game_id = folder_game AND e.run_id = folder_run AND object_path IN (SELECT first_path FROM runs)
), loads AS (
    SELECT 1 AS call_no, game_id, run_id, 'new' AS reason, CAST(1 AS BIGINT) AS file_count FROM runs WHERE NOT is_latest
    UNION ALL
    SELECT 2, game_id, run_id, if(is_latest, 'new', 'changed'), files FROM runs WHERE is_latest OR files > 1
), stored AS (
    SELECT 1 AS call_no, * FROM ${cleaned_events}
    UNION ALL
    SELECT 2, * FROM ${own_folder_shots}
)
SELECT loads.*, count(event_id) AS silver_rows, CAST(coalesce(sum(points_scored), 0) AS BIGINT) AS points
FROM loads LEFT JOIN stored USING (call_no, game_id, run_id)
GROUP BY ALL
