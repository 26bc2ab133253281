SELECT DISTINCT run_id, run_position FROM ${game_overview_page}
