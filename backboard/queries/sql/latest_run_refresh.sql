WITH latest AS ${latest_run}, silver AS (
    FROM ${silver_shots} ANTI JOIN latest USING (game_id, run_id)
    UNION ALL
    FROM ${own_folder_shots} SEMI JOIN latest USING (game_id, run_id)
)
SELECT stats.*, latest.run_id IS NOT NULL AS refreshed
FROM ${game_lines} stats LEFT JOIN latest USING (game_id, run_id)
