WITH earlier AS (WITH silver AS ${silver_shots} FROM ${highest_run_totals}),
     later AS (WITH silver AS ${replace_runs} FROM ${highest_run_totals})
SELECT later.*,
       CASE WHEN earlier.player_id IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM later LEFT JOIN earlier USING (player_id)
