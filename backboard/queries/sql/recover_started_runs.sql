WITH ends AS (
    SELECT game_id, run_id, arg_min(received_at, msg_offset) AS ended_at
    FROM ${routed_messages}
    WHERE route = 'marker'
    GROUP BY ALL
)
SELECT run_id, game_id, status, finished_at AT TIME ZONE 'UTC' AS finished_at, error_message, false AS recovered
FROM load_runs
WHERE status <> 'STARTED'
UNION ALL
SELECT run_id, game_id, if(ended_at IS NULL, 'ERROR', 'SUCCESS'), coalesce(ended_at, TIMESTAMP '2024-02-01'),
       if(ended_at IS NULL, 'no end marker', NULL), true
FROM load_runs LEFT JOIN ends USING (game_id, run_id)
WHERE status = 'STARTED'
