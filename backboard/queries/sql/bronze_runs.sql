SELECT DISTINCT game_id, run_id FROM shot_events WHERE type = 'SHOT'
