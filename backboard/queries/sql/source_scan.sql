FROM shots SEMI JOIN ${pending_games} USING (game_id)
