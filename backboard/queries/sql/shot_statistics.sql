SELECT game_id, run_id, event_id AS shot_id,
       sqrt(pow(x - 25, 2) + pow(y - 4.25, 2)) AS distance,
       CAST(17 AS DOUBLE) AS peak_height,
       coalesce(shot_made = 1, false) AS made,
       printf('%s - %.1fft', coalesce(shot_type, 'None'), shot_distance) AS description
FROM ${silver_shots}
