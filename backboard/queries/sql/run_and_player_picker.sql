SELECT game_id, run_id, player_id,
       'Game ' || game_id || ' / Run ' || run_id AS label,
       dense_rank() OVER (ORDER BY game_id DESC, run_id DESC) AS run_position,
       row_number() OVER (PARTITION BY game_id, run_id ORDER BY player_id NULLS FIRST) AS player_position
FROM (SELECT DISTINCT game_id, run_id, player_id FROM ${silver_shots} WHERE run_id IS NOT NULL)
