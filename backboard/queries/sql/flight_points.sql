-- The 102 points of each row of the enclosing query's table "flights", whose peak height is k.
WITH steps AS (SELECT *, unnest(range(102)) AS shot_coord_index FROM flights),
     timed AS (SELECT *, (shot_coord_index - 1) / 100 AS t, sqrt(k - 7) AS p, sqrt(k - 10) AS q FROM steps)
SELECT * REPLACE (if(t < 0, x, x + (25 - x) * t) AS x, if(t < 0, y, y + (4.25 - y) * t) AS y),
       if(t < 0, 0, k - pow(p - (p + q) * t, 2)) AS z,
       'shot_' || event_id AS line_id,
       printf('%s - %.1fft', coalesce(shot_type, 'None'), shot_distance) AS description,
       shot_outcome AS shot_result
FROM timed
