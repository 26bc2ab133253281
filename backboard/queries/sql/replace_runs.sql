WITH incoming AS ${folder_runs}
FROM ${silver_shots} ANTI JOIN incoming USING (game_id, run_id)
UNION ALL
FROM ${bronze_to_silver} SEMI JOIN incoming USING (game_id, run_id)
