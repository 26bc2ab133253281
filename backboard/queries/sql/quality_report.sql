SELECT game_id, run_id,
       count(*) AS silver_count,
       count(*) FILTER (x < 0 OR x > 100 OR y < 0 OR y > 100) AS invalid_coordinates,
       count(*) FILTER (shot_type NOT IN ('2pt', '3pt')) AS invalid_shot_types,
       count(*) FILTER (shot_type IS NULL) AS null_shot_types
FROM ${silver_shots}
GROUP BY ALL
