SELECT * EXCLUDE (run_position, games, points, shots, fg_pct) FROM ${game_overview_page}
