-- The source's plain makes and misses on the court.
SELECT *, sqrt(pow(x - 25, 2) + pow(y - 4.25, 2)) AS hoop_distance
FROM shots
WHERE result IN (0, 1) AND x BETWEEN 0 AND 50 AND y BETWEEN 0 AND 94
