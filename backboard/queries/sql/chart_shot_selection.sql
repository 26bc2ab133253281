WITH limited AS (
    SELECT * REPLACE (lower(shot_outcome) IN ('made', 'make', 'scored') AS shot_made)
    FROM chart_requests JOIN ${shot_chart_data} USING (game_id, run_id, player_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_id) <= 5000
)
SELECT request_id, event_id, x, y, shot_outcome, shot_type, shot_distance, points_scored, shot_made,
       row_number() OVER (PARTITION BY request_id ORDER BY event_id) <= 50 AS in_preview
FROM limited
WHERE CASE WHEN made_only THEN shot_made WHEN missed_only THEN NOT shot_made ELSE true END
