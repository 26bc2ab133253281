-- The clean shots that lie in the folder of their own run.
WITH landed AS (SELECT e.*, date FROM ${placed_lines} WHERE e.game_id = folder_game AND e.run_id = folder_run)
FROM ${cleaned_events}
