SELECT *,
       CAST(row_number() OVER (ORDER BY career_points DESC NULLS LAST, player_id, game_id, run_id) AS INTEGER)
           AS board_rank
FROM ${player_performance_summary}
QUALIFY board_rank <= 50
