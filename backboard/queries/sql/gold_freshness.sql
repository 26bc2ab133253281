WITH runs AS (SELECT CAST(max(date) AS TIMESTAMP) AS last_updated FROM ${silver_shots} GROUP BY game_id, run_id)
SELECT max(last_updated) AS latest_ts, count(*) AS runs_total,
       count(*) FILTER (last_updated = (SELECT max(last_updated) FROM runs)) AS runs_at_latest
FROM runs
