SELECT * EXCLUDE (route, shots_sent, msg_value, received_at, date) FROM ${closed_run_shots}
