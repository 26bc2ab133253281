WITH runs AS (
    SELECT *, min(run_id) FILTER (status = 'SUCCESS') OVER (PARTITION BY game_id) AS first_success,
           max(run_id) FILTER (status = 'ERROR') OVER (PARTITION BY game_id) AS last_failure
    FROM load_runs
    WHERE game_id IS NOT NULL
)
SELECT game_id,
       count(*) AS attempts,
       count(*) FILTER (status = 'SUCCESS') AS successes,
       count(*) FILTER (status = 'ERROR') AS errors,
       count(*) FILTER (status = 'STARTED') AS still_started,
       first_success AS first_success_run_id,
       CAST(max(finished_at) FILTER (run_id = first_success) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_success_at,
       CASE WHEN first_success IS NOT NULL THEN count(*) FILTER (run_id < first_success) END AS attempts_before_success,
       arg_max(status, run_id) AS last_status,
       max(error_message) FILTER (run_id = last_failure) AS last_error
FROM runs
GROUP BY game_id, first_success
