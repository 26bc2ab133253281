WITH parsed AS (
    SELECT *, regexp_full_match(score_after_shot, '[0-9]{1,9}:[0-9]{1,9}') AS readable,
           if(readable, try_cast(split_part(score_after_shot, ':', 1) AS BIGINT), NULL) AS home,
           if(readable, try_cast(split_part(score_after_shot, ':', 2) AS BIGINT), NULL) AS away
    FROM ${ordered_shots}
)
SELECT id, 'unreadable_score' AS problem, game_id FROM parsed WHERE readable IS NOT true
UNION ALL
SELECT id, 'differential_mismatch', game_id FROM parsed WHERE home - away <> score_differential_after_shot
UNION ALL
SELECT id, 'points_mismatch', game_id
FROM parsed
WHERE abs(CAST(score_differential_after_shot AS HUGEINT) - score_differential_before_shot)
      <> CAST(result AS HUGEINT) * CASE shot_type WHEN '2pt' THEN 2 WHEN '3pt' THEN 3 END
UNION ALL
SELECT id, 'score_went_down', game_id
FROM parsed
WHERE readable
WINDOW plays AS (PARTITION BY game_id ORDER BY seq)
QUALIFY home < lag(home) OVER plays OR away < lag(away) OVER plays
