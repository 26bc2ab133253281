SELECT table_name, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS row_count, count(game_id) AS run_count,
       max(run_id) AS latest_run_id
FROM unnest([
    'player_stats', 'game_stats', 'shot_chart_data', 'temporal_trends', 'shot_zone_analysis',
    'player_performance_summary'
]) AS registered(table_name)
LEFT JOIN ${silver_to_gold} USING (table_name)
GROUP BY table_name
