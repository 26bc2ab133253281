-- The runs that have a folder in bronze.
SELECT DISTINCT folder_game AS game_id, folder_run AS run_id FROM ${placed_lines}
