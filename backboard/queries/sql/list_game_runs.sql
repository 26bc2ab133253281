SELECT DISTINCT game_id, run_id, run_position, label FROM ${run_and_player_picker}
