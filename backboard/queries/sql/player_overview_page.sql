SELECT game_id, run_id, player_id, total_points AS points,
       CAST(row_number() OVER (
           PARTITION BY game_id, run_id ORDER BY total_points DESC NULLS LAST, player_id NULLS LAST
       ) AS INTEGER) AS scorer_rank,
       'Game ' || game_id || ' / Run ' || run_id AS label
FROM ${player_stats}
WHERE run_id IS NOT NULL
QUALIFY scorer_rank <= 15
