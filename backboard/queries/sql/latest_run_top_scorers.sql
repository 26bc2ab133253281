FROM ${player_overview_page}
QUALIFY rank() OVER (ORDER BY run_id DESC, game_id) = 1
