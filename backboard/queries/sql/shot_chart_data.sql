SELECT player_id, game_id, run_id, period, x, y, shot_distance, shot_angle_degrees, shot_zone, shot_made, shot_type,
       points_scored, time, event_id, if(shot_made = 1, 'made', 'missed') AS shot_outcome
FROM ${silver_shots}
