-- What each gold table must hold per run, given the enclosing query's table "silver".
SELECT table_name, game_id, run_id, row_count, shots, points
FROM (
    SELECT game_id, run_id, count(*) AS shots, CAST(sum(points_scored) AS BIGINT) AS points,
           count(DISTINCT [player_id]) AS player_stats,
           CAST(1 AS BIGINT) AS game_stats,
           count(*) AS shot_chart_data,
           count(DISTINCT [period]) AS temporal_trends,
           count(DISTINCT (player_id, shot_zone)) AS shot_zone_analysis,
           count(DISTINCT [player_id]) AS player_performance_summary
    FROM silver
    GROUP BY game_id, run_id
) UNPIVOT (row_count FOR table_name IN (
    player_stats, game_stats, shot_chart_data, temporal_trends, shot_zone_analysis, player_performance_summary
))
