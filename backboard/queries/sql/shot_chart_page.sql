WITH flights AS (
    SELECT chosen.*, coalesce(peak_height, 17) AS k
    FROM ${chart_shot_selection} chosen JOIN chart_requests USING (request_id)
    WHERE k BETWEEN 10 AND 20
)
SELECT request_id, event_id, shot_coord_index, x, y, z, line_id, description, shot_result FROM ${flight_points}
