FROM ${silver_shots} SEMI JOIN ${current_runs} USING (game_id, run_id)
