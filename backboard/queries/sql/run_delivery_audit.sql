WITH topic AS (
    SELECT game_id, run_id, count(*) FILTER (route = 'shot') AS shots, count(*) FILTER (route = 'marker') AS markers
    FROM ${event_decode}
    GROUP BY ALL
), files AS (SELECT folder_game AS game_id, folder_run AS run_id, count(*) AS lines FROM ${placed_lines} GROUP BY ALL),
   typed AS (SELECT game_id, run_id, count(*) AS events FROM shot_events GROUP BY ALL)
SELECT game_id, run_id, status,
       coalesce(shots, 0) AS topic_shots,
       coalesce(markers, 0) AS topic_markers,
       coalesce(lines, 0) AS file_lines,
       coalesce(events, 0) AS typed_events,
       CASE WHEN status IS NULL THEN 'not_in_ledger'
            WHEN topic_shots + topic_markers + file_lines + typed_events > 0
                THEN if(status = 'SUCCESS', 'delivered', 'leftovers')
            ELSE if(status = 'SUCCESS', 'no_data', 'nothing_sent') END AS finding
FROM load_runs
FULL JOIN topic USING (game_id, run_id)
FULL JOIN files USING (game_id, run_id)
FULL JOIN typed USING (game_id, run_id)
WHERE game_id IS NOT NULL AND run_id IS NOT NULL
