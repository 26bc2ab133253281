SELECT DISTINCT run_id, games, points, shots, fg_pct FROM ${game_overview_page}
