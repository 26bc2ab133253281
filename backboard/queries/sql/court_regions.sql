SELECT game_id, run_id, event_id, x, y,
       x BETWEEN 0 AND 50 AND y BETWEEN 0 AND 94 AS in_bounds,
       y <= 47 AS in_near_half,
       x BETWEEN 17 AND 33 AND y BETWEEN 0 AND 19 AS in_key,
       if(y <= 4.25 + sqrt(pow(22.15, 2) - pow(21.65, 2)),
          abs(x - 25) > 21.65,
          sqrt(pow(x - 25, 2) + pow(y - 4.25, 2)) > 22.15) AS beyond_arc
FROM ${silver_shots}
