SELECT run_id, game_id,
       dense_rank() OVER (ORDER BY run_id DESC) AS run_position,
       CAST(row_number() OVER (run ORDER BY total_points DESC NULLS LAST, game_id) AS INTEGER) AS game_rank,
       count(*) OVER run AS games,
       CAST(coalesce(sum(total_points) OVER run, 0) AS BIGINT) AS points,
       CAST(sum(total_shots) OVER run AS BIGINT) AS shots,
       coalesce(avg(overall_shooting_percentage) OVER run * 100, 0) AS fg_pct,
       total_points, total_shots, overall_shooting_percentage, avg_shot_distance, unique_players, last_updated
FROM ${game_stats}
WHERE run_id IS NOT NULL
WINDOW run AS (PARTITION BY run_id)
QUALIFY game_rank <= 100
