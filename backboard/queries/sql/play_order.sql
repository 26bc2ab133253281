SELECT id, game_id, period, time, seq FROM ${ordered_shots}
