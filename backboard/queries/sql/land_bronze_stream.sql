SELECT game_id, run_id, date, msg_value AS line_text FROM ${closed_run_shots}
