SELECT request_id,
       count(event_id) AS total_shots,
       count(*) FILTER (shot_made) AS made_shots,
       if(total_shots = 0, 0, made_shots / total_shots * 100) AS fg_pct,
       CAST(coalesce(sum(points_scored), 0) AS BIGINT) AS points
FROM chart_requests LEFT JOIN ${chart_shot_selection} USING (request_id)
GROUP BY request_id
