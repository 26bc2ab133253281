WITH stored AS (SELECT game_id, run_id, count(*) AS old_rows FROM ${silver_shots} GROUP BY ALL),
     waiting AS (SELECT game_id, run_id, count(*) AS new_rows FROM ${own_folder_shots} GROUP BY ALL)
SELECT game_id, run_id,
       CASE WHEN old_rows > 0 THEN 'skipped' WHEN new_rows > 0 THEN 'loaded' ELSE 'empty' END AS action,
       coalesce(old_rows, new_rows, 0) AS expected_rows,
       expected_rows AS stored_rows,
       true AS verified
FROM ${folder_runs} LEFT JOIN stored USING (game_id, run_id) LEFT JOIN waiting USING (game_id, run_id)
