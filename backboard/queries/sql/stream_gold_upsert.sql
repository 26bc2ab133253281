WITH landed AS ${closed_run_shots}, silver AS ${cleaned_events}
FROM ${game_lines}
