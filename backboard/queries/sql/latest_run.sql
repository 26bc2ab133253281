FROM ${folder_runs} ORDER BY run_id DESC, game_id LIMIT 1
