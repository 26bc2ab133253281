SELECT game_id,
       (SELECT coalesce(max(run_id), 0) FROM load_runs) + row_number() OVER (ORDER BY game_id) AS run_id,
       count(shots.id) AS shots_written, CAST(1 AS BIGINT) AS markers, count(shots.id) AS shots_sent, 'EXACT' AS status
FROM ${source_silver_reconciliation}
ANTI JOIN ${pending_games} USING (game_id)
LEFT JOIN shots USING (game_id)
WHERE verdict <> 'in_step' AND game_id IN (SELECT id FROM games)
GROUP BY game_id
