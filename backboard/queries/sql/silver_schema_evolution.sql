WITH incoming AS ${folder_runs}, clocks AS (
    SELECT e, date,
           min(if(json_type(line_text, 'shot_clock') LIKE '%BIGINT',
                  try_cast(line_text ->> 'shot_clock' AS BIGINT), NULL))
               AS shot_clock
    FROM ${placed_lines}
    WHERE e.type = 'SHOT'
    GROUP BY e, date
)
SELECT game_id, run_id, event_id, player_id, points_scored, date, CAST(NULL AS BIGINT) AS shot_clock
FROM ${silver_shots} ANTI JOIN incoming USING (game_id, run_id)
UNION ALL
SELECT game_id, run_id, event_id, player_id, points_scored, kept.date, shot_clock
FROM ${bronze_to_silver} kept
SEMI JOIN incoming USING (game_id, run_id)
JOIN clocks ON clocks.date IS NOT DISTINCT FROM kept.date AND clocks.e IS NOT DISTINCT FROM struct_pack(
    type, run_id, event_id, game_id, period, player_id, result, score_after_shot, score_diff_after,
    score_diff_before, shot_type, time, x, y, emitted_at
)
