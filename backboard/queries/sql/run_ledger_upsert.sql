WITH bad AS (
    SELECT game_id, arg_min(id, seq) AS shot
    FROM ${ordered_shots}
    WHERE result IS NULL OR x IS NULL OR y IS NULL OR period IS NULL
       OR score_differential_after_shot IS NULL OR score_differential_before_shot IS NULL
    GROUP BY game_id
), opened AS ${new_runs}
SELECT run_id, game_id, status, finished_at AT TIME ZONE 'UTC' AS finished_at, error_message FROM load_runs
UNION ALL
SELECT run_id, game_id, if(shot IS NULL, 'SUCCESS', 'ERROR'), TIMESTAMP '2024-02-01', 'bad shot ' || shot
FROM opened LEFT JOIN bad USING (game_id)
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM load_runs), NULL, 'SKIPPED', NULL, NULL
WHERE NOT EXISTS (FROM opened)
