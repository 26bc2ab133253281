WITH timed AS (
    SELECT *, (epoch_us(received_at) - epoch_us(try_strptime(
               emitted_at, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']
           ))) / 1e6 AS lag
    FROM ${routed_messages}
    WHERE route IN ('shot', 'marker')
)
SELECT game_id, run_id, count(*) AS messages, count(*) - count(lag) AS untimed, count(*) FILTER (lag > 60) AS slow,
       avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM timed
GROUP BY game_id, run_id
