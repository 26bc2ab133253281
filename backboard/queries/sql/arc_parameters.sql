WITH peaks AS (SELECT *, x + (25 - x) * sqrt(10) / (sqrt(10) + sqrt(7)) AS h FROM ${silver_shots})
SELECT game_id, run_id, event_id, x,
       if(abs(h - x) <= 1e-10, -0.1, -pow(sqrt(10) + sqrt(7), 2) / pow(25 - x, 2)) AS a, h
FROM peaks
