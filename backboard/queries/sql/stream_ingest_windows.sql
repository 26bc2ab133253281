SELECT date_trunc('hour', received_at) AS window_start,
       count(*) AS messages,
       count(*) FILTER (route = 'shot') AS shots,
       count(*) FILTER (route = 'marker') AS markers,
       count(*) FILTER (route = 'ignored') AS ignored,
       count(*) FILTER (route = 'bad') AS bad,
       CAST(coalesce(sum(strlen(msg_value)), 0) AS BIGINT) AS payload_bytes,
       count(DISTINCT run_id) FILTER (route IN ('shot', 'marker')) AS active_runs
FROM ${routed_messages}
GROUP BY window_start
