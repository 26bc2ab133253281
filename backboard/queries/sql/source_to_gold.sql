WITH landed AS (
    SELECT *, 'SHOT' AS type, id AS event_id, score_differential_after_shot AS score_diff_after,
           score_differential_before_shot AS score_diff_before, '' AS emitted_at, DATE '2024-02-01' AS date
    FROM shots JOIN ${new_runs} USING (game_id)
), silver AS ${cleaned_events}
FROM ${player_lines}
