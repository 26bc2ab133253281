-- Where each player with twenty usable shots shoots from.
SELECT player_id, count(*) AS attempts,
       count(*) FILTER (hoop_distance < 4) / attempts AS share_rim,
       count(*) FILTER (hoop_distance >= 4 AND hoop_distance < 12) / attempts AS share_short,
       count(*) FILTER (hoop_distance >= 12 AND hoop_distance < 22) / attempts AS share_long,
       count(*) FILTER (hoop_distance >= 22 AND y < 9) / attempts AS share_corner,
       count(*) FILTER (hoop_distance >= 22 AND y >= 9) / attempts AS share_deep
FROM ${usable_shots}
WHERE player_id IS NOT NULL
GROUP BY player_id
HAVING attempts >= 20
