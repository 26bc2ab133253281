SELECT shot_type, shot_zone, beyond_arc,
       count(*) AS shots,
       CAST(sum(points_scored) AS BIGINT) AS points,
       count(*) / sum(count(*)) OVER (PARTITION BY shot_type) AS share_of_type,
       (shot_type = '3pt') = (shot_zone = 'three_point') AS zone_agrees,
       (shot_type = '3pt') = beyond_arc AS arc_agrees
FROM ${silver_shots} s
JOIN ${court_regions} r ON s.game_id = r.game_id AND s.event_id = r.event_id AND s.run_id IS NOT DISTINCT FROM r.run_id
WHERE shot_type IN ('2pt', '3pt') AND in_bounds
GROUP BY shot_type, shot_zone, beyond_arc
