WITH margins AS (
    SELECT game_id, seq, score_differential_after_shot AS margin,
           lag(margin) OVER plays AS previous,
           lag(nullif(margin, 0) IGNORE NULLS) OVER plays AS previous_lead
    FROM ${ordered_shots}
    WHERE margin IS NOT NULL
    WINDOW plays AS (PARTITION BY game_id ORDER BY seq)
)
SELECT game_id, count(*) AS shots_used,
       count(*) FILTER (sign(margin) * sign(previous_lead) < 0) AS lead_changes,
       count(*) FILTER (margin = 0 AND previous <> 0) AS times_tied,
       greatest(max(margin), 0) AS largest_home_lead,
       try_cast(greatest(-CAST(min(margin) AS HUGEINT), 0) AS BIGINT) AS largest_away_lead,
       arg_max(margin, seq) AS final_margin
FROM margins
GROUP BY game_id
